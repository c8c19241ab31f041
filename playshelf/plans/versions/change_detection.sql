-- uses: daily_snapshots, history_ends, current_games
SELECT
    appid,
    load_date,
    ${changed_attributes} AS changed_columns,
    CASE
        WHEN first_free_day IS NULL THEN 'new'
        WHEN v.appid IS NULL THEN 'inactive'
        WHEN len(changed_columns) > 0 THEN 'changed'
        ELSE 'unchanged'
    END AS status
FROM daily_snapshots AS s
LEFT JOIN history_ends USING (appid)
LEFT JOIN current_games AS v USING (appid)
