WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS baskets
    FROM (SELECT DISTINCT order_id, product_category_name AS category FROM priced_items)
    WHERE category IS NOT NULL
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    count(*) AS orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held AS a
JOIN held AS b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.baskets, b.baskets
