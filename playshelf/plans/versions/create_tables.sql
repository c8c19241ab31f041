-- uses: staged_rows
SELECT
    'staging' AS table_name,
    column_name,
    data_type,
    NULL AS layout,
    (SELECT count(*) FROM staged_rows) AS n_rows
FROM (${game_columns} UNION ALL VALUES ('load_date', 'date'))
UNION ALL
SELECT
    'versions',
    column_name,
    data_type,
    CASE column_name WHEN 'valid_from' THEN 'partition' WHEN 'appid' THEN 'cluster' END,
    (SELECT count(*) FROM game_versions)
FROM (
    ${game_columns}
    UNION ALL VALUES ('valid_from', 'date'), ('valid_to', 'date'), ('is_active', 'boolean')
)
