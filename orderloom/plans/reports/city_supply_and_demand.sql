WITH trades AS (
    SELECT *
    FROM (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items)
    JOIN dated_orders USING (order_id)
    LEFT JOIN shop_sellers USING (seller_id)
),
demand AS (
    SELECT
        customer_city AS city,
        customer_state AS state,
        count(*) AS bought,
        count(*) FILTER (seller_city = customer_city AND seller_state = customer_state) AS nearby
    FROM trades
    GROUP BY ALL
),
supply AS (
    SELECT
        seller_city AS city,
        seller_state AS state,
        count(*) AS sold,
        count(DISTINCT seller_id) AS sellers
    FROM trades
    GROUP BY ALL
)
SELECT
    city,
    state,
    coalesce(bought, 0) AS items_bought,
    coalesce(sold, 0) AS items_sold,
    coalesce(nearby, 0) AS items_local,
    coalesce(sellers, 0) AS local_sellers
FROM demand
FULL JOIN supply USING (city, state)
WHERE city IS NOT NULL AND state IS NOT NULL
