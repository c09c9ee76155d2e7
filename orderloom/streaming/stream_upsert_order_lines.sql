SELECT *
FROM (
    SELECT
        order_id, order_item_id::VARCHAR AS order_item_id, order_status, product_id, seller_id,
        order_delivered_customer_date, total_price, NULL::BIGINT AS last_offset
    FROM shop_orders
    LEFT JOIN priced_items USING (order_id)
    UNION ALL
    SELECT
        order_id, order_item_id, order_status, product_id, seller_id,
        order_delivered_customer_date, price + freight_value, event_offset
    FROM decoded_events
    WHERE order_id IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_item_id ORDER BY last_offset DESC NULLS LAST
)
