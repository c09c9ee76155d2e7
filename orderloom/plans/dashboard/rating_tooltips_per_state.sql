WITH categories AS (
    SELECT customer_state, product_category_name, avg(review_score) AS avg_review_score
    FROM served_rows
    WHERE review_score IS NOT NULL AND product_category_name IS NOT NULL
    GROUP BY ALL
),
states AS (
    SELECT customer_state AS state, avg(review_score) AS state_avg_score
    FROM served_rows
    GROUP BY ALL
)
SELECT
    customer_state,
    side,
    row_number() OVER (
        PARTITION BY customer_state, side
        ORDER BY if(side = 'top', -avg_review_score, avg_review_score), product_category_name
    )::INTEGER AS rank,
    product_category_name,
    avg_review_score,
    state_avg_score
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM categories)
JOIN states ON state IS NOT DISTINCT FROM customer_state
QUALIFY rank <= 10
