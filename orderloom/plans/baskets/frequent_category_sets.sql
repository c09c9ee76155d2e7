-- Each step extends the frequent sets of each basket by one later category.
WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM priced_items
    WHERE product_category_name IS NOT NULL
),
frequent AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS categories FROM held
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM frequent
    JOIN held USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category)
        >= (SELECT greatest(5, count(DISTINCT order_id) / 500) FROM held)
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS orders
FROM frequent
WHERE len(categories) > 0
GROUP BY categories
