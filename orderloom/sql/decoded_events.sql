WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
    FROM (SELECT *, try(decode(value)) AS text FROM order_events)
),
fields AS (
    SELECT
        *,
        try_cast(body ->> 'order_item_id' AS DOUBLE) AS item,
        [
            CASE WHEN strftime(try_cast(given AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = given
                THEN timezone('UTC', try_cast(given AS TIMESTAMP))
            END
            FOR given IN [
                body ->> 'order_purchase_timestamp',
                body ->> 'order_delivered_customer_date',
                body ->> 'order_estimated_delivery_date'
            ]
        ] AS times
    FROM objects
)
SELECT
    event_offset,
    event_time,
    value,
    body IS NOT NULL AS readable,
    nullif(body ->> 'order_id', 'NaN') AS order_id,
    nullif(body ->> 'customer_id', 'NaN') AS customer_id,
    nullif(body ->> 'order_status', 'NaN') AS order_status,
    CASE WHEN item = floor(item) THEN try_cast(item AS BIGINT)::VARCHAR END AS order_item_id,
    nullif(body ->> 'product_id', 'NaN') AS product_id,
    nullif(body ->> 'seller_id', 'NaN') AS seller_id,
    CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif(try_cast(body ->> 'price' AS FLOAT), 'NaN'::FLOAT)
    END AS price,
    CASE WHEN json_type(body, 'freight_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif(try_cast(body ->> 'freight_value' AS FLOAT), 'NaN'::FLOAT)
    END AS freight_value,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_delivered_customer_date,
    times[3] AS order_estimated_delivery_date
FROM fields
