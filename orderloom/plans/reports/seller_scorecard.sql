WITH sold AS (
    SELECT DISTINCT order_id, order_item_id, seller_id, amount, delivery_days, delay_days
    FROM priced_items
    JOIN dated_orders USING (order_id)
    WHERE seller_id IS NOT NULL
),
shipments AS (SELECT DISTINCT seller_id, order_id, delivery_days, delay_days FROM sold),
sales AS (SELECT seller_id, count(*) AS items, sum(amount) AS revenue FROM sold GROUP BY ALL),
deliveries AS (
    SELECT
        seller_id,
        count(*) AS orders,
        avg(delivery_days) AS avg_delivery_days,
        count(*) FILTER (delay_days > 0) AS late_orders
    FROM shipments
    GROUP BY ALL
),
ratings AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM shipments
    JOIN scored_reviews USING (order_id)
    GROUP BY ALL
)
SELECT
    seller_id, seller_state, items, orders, revenue, avg_delivery_days, late_orders,
    avg_review_score
FROM sales
JOIN deliveries USING (seller_id)
LEFT JOIN ratings USING (seller_id)
LEFT JOIN shop_sellers USING (seller_id)
