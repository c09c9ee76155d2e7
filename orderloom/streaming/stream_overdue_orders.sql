SELECT
    order_id,
    customer_id,
    order_status,
    timezone('UTC', order_estimated_delivery_date)::DATE AS promised_date,
    ((SELECT max(timezone('UTC', event_time)::DATE) FROM decoded_events) - promised_date)::INTEGER
        AS days_overdue
FROM (
    SELECT *
    FROM decoded_events
    WHERE order_id IS NOT NULL
    QUALIFY event_offset = max(event_offset) OVER (PARTITION BY order_id)
)
WHERE order_delivered_customer_date IS NULL
    AND lower(coalesce(order_status, '')) NOT IN ('delivered', 'canceled', 'unavailable')
    AND days_overdue > 0
