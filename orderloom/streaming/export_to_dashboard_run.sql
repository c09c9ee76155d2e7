SELECT
    customer_state,
    count(*) AS row_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT seller_id) AS sellers,
    sum(total_price::DOUBLE) AS revenue,
    avg(delivery_days) AS avg_delivery_days,
    avg(review_score) AS avg_review_score
FROM served_rows
GROUP BY customer_state
