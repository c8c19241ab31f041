-- Shared text: the rows of a relation `snapshots`, of one day, that open a version.
-- uses: history_ends, current_games
SELECT s.*
FROM snapshots AS s
LEFT JOIN history_ends USING (appid)
LEFT JOIN current_games AS v USING (appid)
WHERE s.load_date >= coalesce(first_free_day, s.load_date) AND (v.appid IS NULL OR ${differs})
