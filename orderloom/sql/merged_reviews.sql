SELECT *
FROM (
    SELECT * FROM scored_reviews
    UNION ALL
    SELECT review_id, order_id, review_score, review_answer_timestamp FROM landed_reviews
)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST
)
