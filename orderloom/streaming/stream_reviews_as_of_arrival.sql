WITH known AS (
    SELECT order_id, review_score, '-infinity'::TIMESTAMPTZ AS landed_at FROM scored_reviews
    UNION ALL
    SELECT order_id, review_score, landed_at FROM landed_reviews
)
SELECT
    event_offset,
    message.order_id,
    count(known.order_id) AS known_reviews,
    avg(review_score) AS avg_review_score
FROM decoded_events AS message
LEFT JOIN known ON known.order_id = message.order_id AND landed_at <= event_time
WHERE message.order_id IS NOT NULL
GROUP BY event_offset, message.order_id
