SELECT
    delay_days,
    count(*) AS reviews,
    count(DISTINCT order_id) AS orders,
    avg(review_score) AS avg_review_score,
    avg((review_score <= 2)::INTEGER) AS low_share
FROM dated_orders
JOIN scored_reviews USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY delay_days
