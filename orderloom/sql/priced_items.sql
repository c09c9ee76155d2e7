SELECT
    order_id, order_item_id, product_id, seller_id, price, freight_value,
    source_category, product_category_name,
    if(isnan(price + freight_value), NULL, price + freight_value) AS amount,
    if(amount IS NULL, NULL, price::FLOAT + freight_value::FLOAT) AS total_price
FROM order_items
LEFT JOIN english_products USING (product_id)
