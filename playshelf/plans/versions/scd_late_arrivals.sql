-- uses: daily_snapshots
WITH sightings AS (
    SELECT * EXCLUDE (row_id, n_rows), 'snapshot' AS origin, row_id FROM daily_snapshots
    UNION ALL
    SELECT * EXCLUDE (version_id, valid_to, is_active), 'version', version_id FROM game_versions
), observations AS (
    SELECT * EXCLUDE (row_id) REPLACE (list_sort(tags) AS tags)
    FROM sightings
    WHERE appid IN (
        SELECT appid FROM daily_snapshots JOIN game_versions USING (appid)
        WHERE load_date <= valid_from
    )
    QUALIFY row_number() OVER (PARTITION BY appid, load_date ORDER BY origin, row_id DESC) = 1
)
SELECT * RENAME (load_date AS valid_from, next_change AS valid_to), next_change IS NULL AS is_active
FROM (${opening_observations})
