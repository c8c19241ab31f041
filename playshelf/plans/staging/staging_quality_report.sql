-- uses: staged_rows
WITH cells AS (
    SELECT
        load_date,
        unnest(json_keys(to_json(staged_rows))) AS column_name,
        unnest(json_extract(to_json(staged_rows), '$.*'))::VARCHAR AS spelled
    FROM staged_rows
)
SELECT
    load_date,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (spelled = 'null') AS n_null,
    count(*) FILTER (spelled IN ('""', '[]')) AS n_empty,
    count(*) FILTER (
        (column_name IN ('developer', 'publisher') AND spelled = '"Unknown"')
        OR (column_name = 'score_rank' AND spelled = '"N/A"')
        OR try_cast(spelled AS DOUBLE) = 0
    ) AS n_default,
    min(try_cast(spelled AS DOUBLE)) AS min_value,
    max(try_cast(spelled AS DOUBLE)) AS max_value
FROM cells
WHERE column_name NOT IN ('row_id', 'appid', 'load_date')
GROUP BY load_date, column_name
