SELECT
    CASE
        WHEN (product_id IN (SELECT product_id FROM shop_products)) IS NOT TRUE
            THEN 'unknown_product'
        WHEN source_category IS NULL THEN 'no_category'
        WHEN source_category IN (SELECT product_category_name FROM category_translation)
            THEN 'null_translation'
        ELSE 'not_listed'
    END AS reason,
    source_category,
    count(*) AS item_rows,
    count(DISTINCT product_id) AS products,
    sum(amount) AS revenue
FROM priced_items
WHERE product_category_name IS NULL
GROUP BY 1, 2
