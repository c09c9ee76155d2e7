WITH months AS (
    SELECT product_category_name, purchase_month, count(*) AS items, sum(amount) AS revenue
    FROM (SELECT DISTINCT * FROM priced_items)
    JOIN dated_orders USING (order_id)
    WHERE product_category_name IS NOT NULL AND purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    rank() OVER (PARTITION BY this.purchase_month ORDER BY this.items DESC)::INTEGER AS rank,
    this.revenue / nullif(earlier.revenue, 0) AS revenue_ratio
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.product_category_name = this.product_category_name
    AND earlier.purchase_month = this.purchase_month - INTERVAL 1 MONTH
