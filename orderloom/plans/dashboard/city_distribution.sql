SELECT
    customer_city,
    customer_state,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT seller_id) AS sellers
FROM served_rows
GROUP BY customer_city, customer_state
