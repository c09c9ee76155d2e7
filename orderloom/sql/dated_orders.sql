SELECT
    *,
    timezone('UTC', order_purchase_timestamp)::DATE AS order_date,
    hour(timezone('UTC', order_purchase_timestamp))::INTEGER AS order_hour,
    date_trunc('month', order_date)::DATE AS purchase_month,
    timezone('UTC', order_delivered_customer_date)::DATE AS delivered_date,
    timezone('UTC', order_estimated_delivery_date)::DATE AS estimated_date,
    (delivered_date - order_date)::INTEGER AS delivery_days,
    (delivered_date - estimated_date)::INTEGER AS delay_days
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
