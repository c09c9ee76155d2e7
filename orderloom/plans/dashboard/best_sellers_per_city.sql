SELECT
    customer_city,
    customer_state,
    product_category_name,
    count(*) AS order_rows,
    sum(amount) AS revenue,
    row_number() OVER (
        PARTITION BY customer_city, customer_state ORDER BY order_rows DESC, product_category_name
    )::INTEGER AS rank
FROM served_rows
WHERE product_category_name IS NOT NULL
GROUP BY customer_city, customer_state, product_category_name
QUALIFY rank <= 10
