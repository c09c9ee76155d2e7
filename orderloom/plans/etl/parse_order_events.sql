SELECT * EXCLUDE (event_time, value) FROM decoded_events
