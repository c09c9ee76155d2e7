SELECT
    order_id, seller_id, product_id, customer_id, order_status, order_item_id,
    order_delivered_customer_date, order_estimated_delivery_date,
    customer_city, customer_state, product_category_name, seller_city, seller_state, review_score,
    hour(timezone('UTC', order_purchase_timestamp))::INTEGER AS order_hour,
    timezone('UTC', order_purchase_timestamp)::DATE AS order_date,
    price + freight_value AS total_price,
    total_price::DOUBLE AS amount,
    timezone('UTC', order_delivered_customer_date)::DATE - order_date AS delivery_days,
    event_offset, event_time
FROM decoded_events
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN english_products USING (product_id)
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN scored_reviews USING (order_id)
