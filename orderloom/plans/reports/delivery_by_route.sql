SELECT
    seller_state,
    customer_state,
    count(*) AS shipments,
    avg(delivery_days) AS avg_days,
    median(delivery_days)::DOUBLE AS median_days,
    avg((delay_days > 0)::INTEGER) AS late_share
FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
JOIN dated_orders USING (order_id)
LEFT JOIN shop_sellers USING (seller_id)
WHERE delivery_days IS NOT NULL
GROUP BY seller_state, customer_state
