WITH serving AS (FROM streamed_rows),
choices AS (
    SELECT setting AS choice, setting, NULL::BIGINT AS selection_id
    FROM unnest(['states', 'cities']) t(setting)
    UNION
    SELECT selection_id::VARCHAR, 'map', selection_id FROM map_selections
),
chosen_rows AS (
    {{preset_rows}}
    UNION ALL
    SELECT selection_id::VARCHAR, serving.*
    FROM (SELECT DISTINCT * FROM map_selections) AS picked
    JOIN serving
        ON serving.customer_city IS NOT DISTINCT FROM picked.customer_city
        AND serving.customer_state IS NOT DISTINCT FROM picked.customer_state
)
SELECT * FROM ({{figures_per_view}})
