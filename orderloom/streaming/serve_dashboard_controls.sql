WITH served_rows AS (SELECT * FROM streamed_rows)
SELECT
    control, field, member, customer_state, side, product_category_name, selection_id,
    rank, avg_review_score, state_avg_score, orders, customers, revenue
FROM (
    SELECT 'filter_members' AS control, * FROM ({{filter_members}})
    UNION ALL BY NAME
    SELECT 'relevant_categories' AS control, * FROM ({{relevant_categories}})
    UNION ALL BY NAME
    SELECT 'rating_tooltips_per_state' AS control, * FROM ({{rating_tooltips_per_state}})
    UNION ALL BY NAME
    SELECT 'map_selection_summary' AS control, * FROM ({{map_selection_summary}})
)
