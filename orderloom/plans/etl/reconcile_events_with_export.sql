WITH exported AS (
    SELECT DISTINCT
        order_id, order_item_id::VARCHAR AS item, order_status, purchase_month,
        if(isnan(price), NULL, price::FLOAT) AS price
    FROM dated_orders
    LEFT JOIN order_items USING (order_id)
),
logged AS (
    SELECT
        order_id, order_item_id AS item, order_status, price,
        date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS purchase_month
    FROM decoded_events
    WHERE order_id IS NOT NULL
    QUALIFY event_offset = max(event_offset) OVER (PARTITION BY order_id, order_item_id)
)
SELECT
    if(e.order_id IS NULL, l.purchase_month, e.purchase_month) AS purchase_month,
    CASE
        WHEN l.order_id IS NULL THEN 'only_export'
        WHEN e.order_id IS NULL THEN 'only_log'
        WHEN e.order_status IS DISTINCT FROM l.order_status THEN 'status_differs'
        WHEN e.price IS DISTINCT FROM l.price THEN 'price_differs'
        ELSE 'same'
    END AS outcome,
    count(*) AS lines
FROM exported AS e
FULL JOIN logged AS l ON e.order_id = l.order_id AND e.item IS NOT DISTINCT FROM l.item
GROUP BY 1, 2
