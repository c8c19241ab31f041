-- uses: staged_rows, accepted_lines, line_fields
SELECT
    lower(field) AS column_name,
    CASE
        WHEN bool_and(is_integer) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(DISTINCT line_id) AS n_values,
    (SELECT count(*) FROM staged_rows) + (SELECT count(*) FROM accepted_lines) - n_values
        AS n_nulls,
    min(load_date) AS first_date
FROM line_fields
JOIN accepted_lines USING (line_id)
WHERE lower(field) NOT IN (
    'appid', 'name', 'genre', 'tags', 'positive', 'negative', 'developer', 'publisher',
    'score_rank', 'owners', 'min_owners', 'max_owners', 'average_forever', 'average_2weeks',
    'median_forever', 'median_2weeks', 'ccu', 'price', 'initialprice', 'discount', 'languages',
    'load_date'
)
GROUP BY column_name
