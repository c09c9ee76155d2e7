SELECT
    selection_id,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(amount) AS revenue,
    avg(review_score) AS avg_review_score
FROM (SELECT DISTINCT * FROM map_selections) AS picked
LEFT JOIN served_rows AS sale
    ON sale.customer_city IS NOT DISTINCT FROM picked.customer_city
    AND sale.customer_state IS NOT DISTINCT FROM picked.customer_state
GROUP BY selection_id
