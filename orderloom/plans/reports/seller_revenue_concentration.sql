WITH sellers AS (
    SELECT
        seller_id,
        sum(coalesce(
            100 * try_cast(price::VARCHAR AS DECIMAL(18, 2))
            + 100 * try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)),
            0
        ))::BIGINT AS revenue_cents
    FROM (SELECT DISTINCT * FROM priced_items)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT
    *,
    row_number() OVER richest_first AS rank,
    sum(revenue_cents) OVER richest_first / nullif(sum(revenue_cents) OVER (), 0)
        AS cumulative_share
FROM sellers
WINDOW richest_first AS (ORDER BY revenue_cents DESC, seller_id)
