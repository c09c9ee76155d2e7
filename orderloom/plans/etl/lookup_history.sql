WITH delivered AS (
    SELECT 'customer' AS lookup, customer_id AS id, customer_city AS name, customer_state AS state,
        landed_at, 0 AS line_no
    FROM (FROM shop_customers UNION ALL BY NAME FROM customer_versions)
    UNION ALL
    SELECT 'seller', seller_id, seller_city, seller_state, landed_at, 0
    FROM (FROM shop_sellers UNION ALL BY NAME FROM seller_versions)
    UNION ALL
    SELECT 'product', product_id, product_category_name, NULL, landed_at, 0
    FROM (FROM shop_products UNION ALL BY NAME FROM product_versions)
    UNION ALL
    SELECT 'translation', product_category_name, product_category_name_english, NULL, landed_at,
        line_no
    FROM (FROM category_translation UNION ALL BY NAME FROM translation_versions)
),
entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY lookup ORDER BY landed_at NULLS FIRST) AS delivery
    FROM delivered
    QUALIFY 1 = row_number() OVER (PARTITION BY lookup, id, landed_at ORDER BY line_no DESC)
),
deliveries AS (SELECT DISTINCT lookup, delivery, landed_at FROM entries),
periods AS (
    SELECT lookup, id, name, state, min(delivery) AS opened, max(delivery) + 1 AS closed
    FROM (
        SELECT *,
            delivery - row_number() OVER (PARTITION BY lookup, id, name, state ORDER BY delivery)
                AS gaps
        FROM entries
        WHERE id IS NOT NULL
    )
    GROUP BY lookup, id, name, state, gaps
)
SELECT p.lookup, id, opening.landed_at AS valid_from, closing.landed_at AS valid_to, name, state
FROM periods AS p
JOIN deliveries AS opening ON opening.lookup = p.lookup AND opening.delivery = opened
LEFT JOIN deliveries AS closing ON closing.lookup = p.lookup AND closing.delivery = closed
