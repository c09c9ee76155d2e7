SELECT customer_state, count(*) AS delivered_rows, avg(delivery_days) AS avg_delivery_days
FROM streamed_rows
WHERE delivery_days IS NOT NULL
GROUP BY customer_state
