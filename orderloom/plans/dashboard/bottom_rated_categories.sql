SELECT
    product_category_name,
    avg(review_score) AS avg_review_score,
    row_number() OVER (ORDER BY avg_review_score, product_category_name)::INTEGER AS rank
FROM served_rows
WHERE product_category_name IS NOT NULL AND review_score IS NOT NULL
GROUP BY product_category_name
QUALIFY rank <= 10
