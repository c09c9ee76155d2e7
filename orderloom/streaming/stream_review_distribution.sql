WITH served_rows AS (SELECT * FROM streamed_rows)
SELECT review_score, orders, share FROM ({{review_score_distribution}})
