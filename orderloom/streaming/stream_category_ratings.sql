SELECT
    product_category_name,
    count(*) AS scored_rows,
    avg(review_score) AS avg_review_score,
    row_number() OVER (ORDER BY avg_review_score DESC, product_category_name)::INTEGER AS top_rank,
    row_number() OVER (ORDER BY avg_review_score, product_category_name)::INTEGER AS bottom_rank
FROM streamed_rows
WHERE product_category_name IS NOT NULL AND review_score IS NOT NULL
GROUP BY product_category_name
