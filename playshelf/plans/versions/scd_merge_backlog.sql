-- A game's current version takes part as an observation from the beginning of time.
-- uses: daily_snapshots, history_ends, current_games
WITH observations AS (
    SELECT * EXCLUDE (row_id, n_rows, first_free_day)
    FROM daily_snapshots
    LEFT JOIN history_ends USING (appid)
    WHERE load_date >= coalesce(first_free_day, load_date)
    UNION ALL
    SELECT * EXCLUDE (version_id, valid_from, n_active), DATE '-infinity' FROM current_games
), opened AS (
    SELECT * FROM (${opening_observations}) WHERE isfinite(load_date)
)
SELECT v.* EXCLUDE (version_id) REPLACE (
    coalesce(closed_on, valid_to) AS valid_to,
    is_active AND closed_on IS NULL AS is_active
)
FROM game_versions AS v
LEFT JOIN (SELECT appid, min(load_date) AS closed_on FROM opened GROUP BY appid) AS closings
    ON closings.appid = v.appid AND is_active
UNION ALL
SELECT *, next_change IS NULL FROM opened
