SELECT
    order_id,
    first(customer_id ORDER BY event_offset DESC) AS customer_id,
    first(order_status ORDER BY event_offset DESC) AS order_status,
    count(DISTINCT order_item_id) AS items,
    sum(price::DOUBLE + freight_value::DOUBLE) FILTER (is_newest AND order_item_id IS NOT NULL)
        AS order_value,
    count(*) AS messages
FROM (
    SELECT
        *,
        event_offset = max(event_offset) OVER (PARTITION BY order_id, order_item_id) AS is_newest
    FROM decoded_events
    WHERE order_id IS NOT NULL
)
GROUP BY order_id
