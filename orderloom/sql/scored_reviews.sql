SELECT
    review_id,
    order_id,
    CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+(\.[0-9]*)? *')
        THEN try_cast(split_part(review_score, '.', 1) AS INTEGER)
    END AS review_score,
    review_answer_timestamp
FROM order_reviews
