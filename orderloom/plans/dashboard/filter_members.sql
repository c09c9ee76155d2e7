SELECT 'customer_city' AS field, customer_city AS member FROM served_rows
UNION SELECT 'customer_state', customer_state FROM served_rows
UNION SELECT 'review_score', review_score::VARCHAR FROM served_rows
