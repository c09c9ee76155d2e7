SELECT
    review_score,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id)
        / (SELECT count(DISTINCT order_id) FROM served_rows WHERE review_score IS NOT NULL) AS share,
    (SELECT avg(review_score) FROM served_rows) AS avg_review_score
FROM served_rows
WHERE review_score IS NOT NULL
GROUP BY review_score
