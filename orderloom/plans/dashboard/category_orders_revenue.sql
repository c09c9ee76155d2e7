SELECT product_category_name, count(DISTINCT order_id) AS orders, sum(amount) AS revenue
FROM served_rows
GROUP BY product_category_name
