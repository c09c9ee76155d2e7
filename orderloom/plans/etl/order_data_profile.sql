WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            total_price::DOUBLE AS total_price,
            year(order_date) AS order_date,
            year(timezone('UTC', order_delivered_customer_date)) AS order_delivered_customer_date,
            year(timezone('UTC', order_estimated_delivery_date)) AS order_estimated_delivery_date
        )
        FROM ({{backfill_order_data}})
    )
),
cells AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'total_price' THEN 'FLOAT'
            WHEN column_name IN ('review_score', 'order_hour') THEN 'INT'
            WHEN column_name = 'order_date' THEN 'DATE'
            WHEN column_name LIKE '%date' THEN 'TIMESTAMP'
            ELSE 'VARCHAR(255)'
        END AS sql_type
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    sql_type,
    count(cell) AS non_null,
    count(*) - count(cell) AS null_rows,
    if(sql_type = 'VARCHAR(255)', count(DISTINCT cell), NULL) AS distinct_values,
    if(sql_type = 'VARCHAR(255)', count(*) FILTER (length(cell) > 255), NULL) AS too_long,
    sum(try_cast(cell AS DOUBLE)) FILTER (sql_type IN ('FLOAT', 'INT')) AS total,
    min(try_cast(cell AS INTEGER)) FILTER (sql_type IN ('DATE', 'TIMESTAMP')) AS first_year,
    max(try_cast(cell AS INTEGER)) FILTER (sql_type IN ('DATE', 'TIMESTAMP')) AS last_year
FROM cells
GROUP BY column_name, sql_type
