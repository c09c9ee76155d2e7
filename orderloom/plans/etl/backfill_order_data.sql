SELECT * EXCLUDE (amount, delivery_days) FROM served_rows
