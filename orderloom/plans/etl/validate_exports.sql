WITH on_orders AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items)) AS order_without_items,
        count(*) FILTER ((customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE)
            AS order_unknown_customer,
        count(*) FILTER (order_purchase_timestamp IS NULL) AS order_no_purchase_time,
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
            AS order_delivered_before_purchase
    FROM shop_orders
),
on_items AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS item_unknown_order,
        count(*) FILTER ((product_id IN (SELECT product_id FROM shop_products)) IS NOT TRUE)
            AS item_unknown_product,
        count(*) FILTER ((seller_id IN (SELECT seller_id FROM shop_sellers)) IS NOT TRUE)
            AS item_unknown_seller,
        count(*) - count(DISTINCT (order_id, order_item_id)) AS item_repeated,
        count(*) FILTER (
            (isnan(price) OR isnan(freight_value) OR price < 0 OR freight_value < 0) IS NOT FALSE
        ) AS item_bad_amount
    FROM order_items
),
on_reviews AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER ((order_id IN (SELECT order_id FROM shop_orders)) IS NOT TRUE)
            AS review_unknown_order,
        count(*) FILTER ((review_score BETWEEN 1 AND 5) IS NOT TRUE) AS review_bad_score
    FROM scored_reviews
)
SELECT name AS check_name, checked_rows, value AS failing_rows
FROM (
    FROM (UNPIVOT on_orders ON COLUMNS('^order_'))
    UNION ALL FROM (UNPIVOT on_items ON COLUMNS('^item_'))
    UNION ALL FROM (UNPIVOT on_reviews ON COLUMNS('^review_'))
)
