SELECT
    product_category_name,
    count(order_id) AS order_rows,
    sum(amount) AS revenue,
    row_number() OVER (ORDER BY order_rows DESC, product_category_name)::INTEGER AS rank
FROM served_rows
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
QUALIFY rank <= 10
