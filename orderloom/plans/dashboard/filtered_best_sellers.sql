SELECT
    product_category_name,
    count(*) AS order_rows,
    sum(amount) AS revenue,
    row_number() OVER (ORDER BY order_rows DESC, product_category_name)::INTEGER AS rank
FROM served_rows
WHERE product_category_name IS NOT NULL
    AND customer_state IN ('XB', 'XC')
    AND (customer_city IN ('ombrelis', 'quelvaça', 'sevrumbe') OR customer_city IS NULL)
GROUP BY product_category_name
QUALIFY rank <= 10
