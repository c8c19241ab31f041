-- uses: select_incremental, validated_catalog, refresh_priority, run_records
WITH chosen AS (
    SELECT appid FROM select_incremental WHERE reason = 'new'
    UNION ALL
    SELECT appid
    FROM refresh_priority
    SEMI JOIN validated_catalog USING (appid)
    QUALIFY row_number() OVER (ORDER BY rank) <= (SELECT count(*) // 100 FROM refresh_priority)
), snapshots AS (
    SELECT * FROM run_records SEMI JOIN chosen USING (appid)
), sightings AS (
    SELECT appid, valid_from AS day FROM game_versions
    UNION ALL SELECT appid, load_date FROM staged_games
    UNION ALL SELECT appid, load_date FROM snapshots
)
SELECT *
FROM (${merged_snapshots})
JOIN (SELECT appid, max(day) AS last_seen FROM sightings GROUP BY appid) USING (appid)
