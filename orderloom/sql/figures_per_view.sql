-- The figures of all sheets for each `choice` in `choices`, over its rows in `chosen_rows`.
WITH categories AS (
    SELECT choice, product_category_name AS name, count(DISTINCT order_id) AS orders,
        count(order_id) AS order_rows, sum(amount) AS revenue, avg(review_score) AS score
    FROM chosen_rows
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY choice ORDER BY score DESC NULLS LAST, name) AS best,
        row_number() OVER (PARTITION BY choice ORDER BY score NULLS LAST, name) AS worst,
        row_number() OVER (PARTITION BY choice ORDER BY order_rows DESC, name) AS sold
    FROM categories
    WHERE name IS NOT NULL
),
scored AS (
    SELECT choice, count(DISTINCT order_id) AS all_orders, avg(review_score) AS overall
    FROM chosen_rows
    WHERE review_score IS NOT NULL
    GROUP BY choice
),
sheets AS (
    SELECT choice, 'average_delivery_time' AS sheet, NULL::VARCHAR AS member,
        NULL::VARCHAR AS member_state, MAP {'avg_delivery_days': avg(delivery_days)} AS figures
    FROM choices LEFT JOIN chosen_rows USING (choice)
    GROUP BY choice
    UNION ALL
    SELECT choice, 'top_rated_categories', name, NULL, MAP {'avg_review_score': score, 'rank': best}
    FROM ranked WHERE best <= 10
    UNION ALL
    SELECT choice, 'bottom_rated_categories', name, NULL,
        MAP {'avg_review_score': score, 'rank': worst}
    FROM ranked WHERE worst <= 10 AND score IS NOT NULL
    UNION ALL
    SELECT choice, 'orders_per_day', order_date::VARCHAR, NULL,
        MAP {'orders': count(DISTINCT order_id)}
    FROM chosen_rows GROUP BY choice, order_date
    UNION ALL
    SELECT choice, 'city_distribution', customer_city, customer_state,
        MAP {'customers': count(DISTINCT customer_id), 'sellers': count(DISTINCT seller_id)}
    FROM chosen_rows GROUP BY choice, customer_city, customer_state
    UNION ALL
    SELECT choice, 'category_orders_revenue', name, NULL, MAP {'orders': orders, 'revenue': revenue}
    FROM categories
    UNION ALL
    SELECT choice, 'best_selling_categories', name, NULL,
        MAP {'order_rows': order_rows, 'revenue': revenue, 'rank': sold}
    FROM ranked WHERE sold <= 10
    UNION ALL
    SELECT choice, 'review_score_distribution', review_score::VARCHAR, NULL,
        MAP {
            'orders': count(DISTINCT order_id),
            'share': count(DISTINCT order_id) / all_orders,
            'avg_review_score': overall
        }
    FROM chosen_rows JOIN scored USING (choice)
    WHERE review_score IS NOT NULL
    GROUP BY choice, review_score, all_orders, overall
)
SELECT
    choices.* EXCLUDE (choice),
    sheet,
    member,
    member_state,
    unnest(map_keys(figures)) AS measure,
    unnest(map_values(figures))::DOUBLE AS value
FROM sheets JOIN choices USING (choice)
