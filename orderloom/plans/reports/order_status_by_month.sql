SELECT
    purchase_month,
    lower(trim(order_status, ' ')) AS status,
    count(*) AS orders,
    orders / sum(orders) OVER (PARTITION BY purchase_month) AS share
FROM dated_orders
GROUP BY purchase_month, status
