SELECT
    event_offset,
    order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY event_offset)::INTEGER AS change_no,
    previous_status,
    order_status,
    event_time
FROM (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY event_offset) AS previous_status
    FROM decoded_events
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
)
WHERE previous_status IS DISTINCT FROM order_status
