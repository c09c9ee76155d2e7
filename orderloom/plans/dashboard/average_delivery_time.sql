SELECT avg(delivery_days) AS avg_delivery_days FROM served_rows
