WITH sold AS (
    SELECT product_category_name, count(*) AS item_rows, sum(amount) AS item_revenue
    FROM priced_items
    SEMI JOIN shop_orders USING (order_id)
    GROUP BY ALL
),
served AS (
    SELECT product_category_name AS category, count(*) AS row_count, sum(amount) AS served_revenue
    FROM served_rows
    WHERE order_item_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    sold.*,
    row_count AS served_rows,
    served_revenue,
    served_revenue / nullif(item_revenue, 0) AS inflation
FROM sold
JOIN served ON category IS NOT DISTINCT FROM product_category_name
