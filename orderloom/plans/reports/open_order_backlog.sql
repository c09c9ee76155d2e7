WITH waiting AS (
    SELECT
        customer_state,
        estimated_date,
        unnest(generate_series(
            order_date,
            least(delivered_date - 1, (SELECT max(order_date) FROM dated_orders)),
            INTERVAL 1 DAY
        ))::DATE AS backlog_date
    FROM dated_orders
    WHERE coalesce(lower(order_status), '') NOT IN ('canceled', 'unavailable')
)
SELECT
    customer_state,
    backlog_date,
    count(*) AS open_orders,
    count(*) FILTER (estimated_date < backlog_date) AS overdue_orders
FROM waiting
GROUP BY customer_state, backlog_date
