SELECT event_offset, order_id, review_id, review_score, review_answer_timestamp
FROM decoded_events
JOIN scored_reviews USING (order_id)
WHERE review_answer_timestamp
    BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 720 HOURS
