-- uses: daily_states
SELECT
    appid,
    CASE WHEN v.appid IS NULL THEN 'added' WHEN s.appid IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    ${changed_attributes} AS changed_columns,
    v.version_id AS old_version_id,
    s.version_id AS new_version_id
FROM (SELECT * FROM daily_states WHERE day = DATE '2025-08-01') AS v
FULL JOIN (SELECT * FROM daily_states WHERE day = DATE '2025-09-30') AS s USING (appid)
WHERE change <> 'changed' OR len(changed_columns) > 0
