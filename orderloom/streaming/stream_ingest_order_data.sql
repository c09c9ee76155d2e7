SELECT * EXCLUDE (amount, delivery_days, event_offset, event_time) FROM streamed_rows
