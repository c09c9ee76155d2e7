SELECT order_id, order_item_id, product_id, seller_id, price, usual_price
FROM (
    SELECT
        *,
        count(*) OVER other_sales AS other_lines,
        exp(avg(ln(price)) OVER other_sales) AS usual_price
    FROM (
        SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price
        FROM order_items
        WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    )
    WINDOW other_sales AS (
        PARTITION BY product_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE other_lines >= 2 AND round(price / usual_price, 6) >= 20
