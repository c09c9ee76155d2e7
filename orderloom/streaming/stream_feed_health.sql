SELECT
    to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS arrival_hour,
    count(*) AS messages,
    sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes,
    count(*) FILTER (NOT readable) AS unreadable,
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers))
        AS unknown_customers,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM shop_products))
        AS unknown_products,
    count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM shop_sellers))
        AS unknown_sellers,
    max(order_purchase_timestamp) AS newest_purchase
FROM decoded_events
GROUP BY arrival_hour
