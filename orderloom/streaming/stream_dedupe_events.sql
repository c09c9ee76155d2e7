SELECT DISTINCT * EXCLUDE (event_offset, event_time, value, readable)
FROM decoded_events
WHERE order_id IS NOT NULL
