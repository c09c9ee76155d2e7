SELECT order_date, count(DISTINCT order_id) AS orders FROM served_rows GROUP BY order_date
