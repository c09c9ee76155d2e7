WITH sheets AS (
    SELECT 'average_delivery_time' AS sheet, NULL::VARCHAR AS member, NULL::VARCHAR AS member_state,
        MAP {'avg_delivery_days': avg_delivery_days} AS figures
    FROM ({{average_delivery_time}})
    UNION ALL
    SELECT 'top_rated_categories', product_category_name, NULL,
        MAP {'avg_review_score': avg_review_score, 'rank': rank}
    FROM ({{top_rated_categories}})
    UNION ALL
    SELECT 'bottom_rated_categories', product_category_name, NULL,
        MAP {'avg_review_score': avg_review_score, 'rank': rank}
    FROM ({{bottom_rated_categories}})
    UNION ALL
    SELECT 'orders_per_day', order_date::VARCHAR, NULL, MAP {'orders': orders}
    FROM ({{orders_per_day}})
    UNION ALL
    SELECT 'city_distribution', customer_city, customer_state,
        MAP {'customers': customers, 'sellers': sellers}
    FROM ({{city_distribution}})
    UNION ALL
    SELECT 'category_orders_revenue', product_category_name, NULL,
        MAP {'orders': orders, 'revenue': revenue}
    FROM ({{category_orders_revenue}})
    UNION ALL
    SELECT 'best_selling_categories', product_category_name, NULL,
        MAP {'order_rows': order_rows, 'revenue': revenue, 'rank': rank}
    FROM ({{best_selling_categories}})
    UNION ALL
    SELECT 'review_score_distribution', review_score::VARCHAR, NULL,
        MAP {'orders': orders, 'share': share, 'avg_review_score': avg_review_score}
    FROM ({{review_score_distribution}})
)
SELECT
    sheet,
    member,
    member_state,
    unnest(map_keys(figures)) AS measure,
    unnest(map_values(figures))::DOUBLE AS value
FROM sheets
