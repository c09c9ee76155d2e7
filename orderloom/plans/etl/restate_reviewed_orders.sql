WITH current_scores AS (
    SELECT * FROM scored_reviews ANTI JOIN landed_reviews USING (order_id)
    UNION ALL
    SELECT * FROM merged_reviews SEMI JOIN landed_reviews USING (order_id)
)
SELECT
    order_id, seller_id, product_id, customer_id, order_status,
    order_item_id::VARCHAR AS order_item_id,
    order_delivered_customer_date, order_estimated_delivery_date,
    customer_city, customer_state, product_category_name, seller_city, seller_state, review_score,
    order_hour, order_date, total_price
FROM dated_orders
LEFT JOIN priced_items USING (order_id)
LEFT JOIN shop_sellers USING (seller_id)
LEFT JOIN current_scores USING (order_id)
