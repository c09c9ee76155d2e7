WITH served_rows AS (SELECT * FROM streamed_rows)
SELECT * FROM ({{dashboard_refresh}})
