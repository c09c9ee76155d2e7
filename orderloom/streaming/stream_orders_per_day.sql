SELECT order_date, count(DISTINCT order_id) AS orders
FROM streamed_rows
WHERE order_id IS NOT NULL
GROUP BY order_date
