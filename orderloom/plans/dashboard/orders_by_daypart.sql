SELECT order_hour::VARCHAR AS order_hour, daypart, orders, daypart_orders
FROM (
    SELECT
        order_hour,
        CASE
            WHEN order_hour < 7 THEN 'Dawn'
            WHEN order_hour < 13 THEN 'Morning'
            WHEN order_hour < 19 THEN 'Afternoon'
            WHEN order_hour < 24 THEN 'Night'
        END AS daypart,
        count(*) AS orders,
        sum(orders) OVER (PARTITION BY daypart)::BIGINT AS daypart_orders
    FROM dated_orders
    GROUP BY order_hour
)
