SELECT
    order_year,
    order_month,
    make_date(order_year, coalesce(order_month, 1), 1) AS period_start,
    count(DISTINCT order_id) AS orders,
    sum(amount) AS revenue
FROM (
    SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
    FROM served_rows
    WHERE order_date IS NOT NULL
)
GROUP BY GROUPING SETS ((order_year, order_month), (order_year))
