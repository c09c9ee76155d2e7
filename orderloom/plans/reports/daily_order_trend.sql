WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM dated_orders
),
states AS (SELECT DISTINCT customer_state AS state FROM dated_orders WHERE order_date IS NOT NULL),
daily AS (
    SELECT state, day, count(order_id) AS orders
    FROM (FROM states, calendar)
    LEFT JOIN dated_orders ON order_date = day AND customer_state IS NOT DISTINCT FROM state
    GROUP BY state, day
)
SELECT
    state AS customer_state,
    day AS order_date,
    orders,
    avg(orders) OVER (PARTITION BY state ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
    sum(orders) OVER (PARTITION BY state ORDER BY day)::BIGINT AS running_orders,
    lag(orders, 364) OVER (PARTITION BY state ORDER BY day) AS orders_year_ago
FROM daily
