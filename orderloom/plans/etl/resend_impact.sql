WITH needed AS (
    SELECT event_offset
    FROM decoded_events
    QUALIFY order_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY order_id, customer_id, order_status, order_item_id, product_id, seller_id,
            price, freight_value, order_purchase_timestamp, order_delivered_customer_date,
            order_estimated_delivery_date
    )
)
SELECT
    product_category_name,
    count(needed.event_offset) AS event_rows,
    count(*) AS stored_rows,
    sum(amount) FILTER (needed.event_offset IS NOT NULL) AS event_revenue,
    sum(amount) AS stored_revenue,
    stored_revenue / nullif(event_revenue, 0) AS inflation
FROM streamed_rows LEFT JOIN needed USING (event_offset)
GROUP BY product_category_name
