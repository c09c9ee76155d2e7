-- A line continues the record before it if an odd number of quotes has gone by.
WITH file_lines AS (
    SELECT file_id, landed_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(ltrim(content, chr(65279)), chr(10)) AS parts FROM review_files)
),
starts AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0 AS opens
    FROM (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes FROM file_lines)
),
records AS (
    SELECT
        file_id,
        landed_at,
        record_no,
        regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (
        SELECT *, count_if(opens) OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
        FROM starts
    )
    GROUP BY file_id, landed_at, record_no
),
split AS (
    SELECT
        file_id,
        landed_at,
        [
            nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS field
    FROM records
    WHERE record <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) > 1
)
SELECT
    file_id,
    landed_at,
    field[1] AS review_id,
    field[2] AS order_id,
    CASE WHEN regexp_full_match(field[3], ' *[+-]?[0-9]+(\.[0-9]*)? *')
        THEN try_cast(split_part(field[3], '.', 1) AS INTEGER)
    END AS review_score,
    field[4] AS review_comment,
    CASE WHEN strftime(try_cast(field[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[5]
        THEN timezone('UTC', try_cast(field[5] AS TIMESTAMP))
    END AS review_answer_timestamp
FROM split
WHERE len(field) = 5 AND field[2] IS NOT NULL
