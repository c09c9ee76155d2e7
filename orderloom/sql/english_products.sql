SELECT
    product_id,
    product_category_name AS source_category,
    (
        SELECT product_category_name_english
        FROM category_translation AS line
        WHERE line.product_category_name = product.product_category_name
        ORDER BY line_no DESC
        LIMIT 1
    ) AS product_category_name
FROM shop_products AS product
