-- Shared text: the versioned table after merging a relation `snapshots`, of one day.
WITH opened AS (${opening_snapshots})
SELECT v.* EXCLUDE (version_id) REPLACE (
    coalesce(opened.load_date, valid_to) AS valid_to,
    is_active AND opened.appid IS NULL AS is_active
)
FROM game_versions AS v
LEFT JOIN opened ON opened.appid = v.appid AND is_active
UNION ALL
SELECT *, NULL, true FROM opened
