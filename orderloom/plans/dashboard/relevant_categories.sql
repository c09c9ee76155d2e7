SELECT DISTINCT customer_state, product_category_name
FROM served_rows
WHERE product_category_name IS NOT NULL
