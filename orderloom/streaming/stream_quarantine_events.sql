SELECT
    event_offset,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
    END AS reason,
    value
FROM decoded_events
WHERE reason IS NOT NULL
