SELECT
    ['city_state', 'city', 'state', 'all'][grouping(customer_city, customer_state) + 1] AS level,
    customer_city,
    customer_state,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT seller_id) AS sellers,
    sum(amount) AS revenue,
    avg(delivery_days) AS avg_delivery_days,
    avg(review_score) AS avg_review_score
FROM served_rows
GROUP BY CUBE (customer_city, customer_state)
HAVING count(*) > 0
