SELECT
    dense_rank() OVER (ORDER BY shop_orders.order_purchase_timestamp NULLS LAST, order_id)
        AS order_seq,
    order_id, customer_id, order_status, order_item_id, product_id, seller_id,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(freight_value), freight_value, NULL) AS freight_value,
    date_trunc('second', order_purchase_timestamp) AS order_purchase_timestamp,
    date_trunc('second', order_delivered_customer_date) AS order_delivered_customer_date,
    date_trunc('second', order_estimated_delivery_date) AS order_estimated_delivery_date
FROM shop_orders
LEFT JOIN order_items USING (order_id)
