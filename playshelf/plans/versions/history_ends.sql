-- Per stored game, the first day on which a snapshot is not late.
SELECT appid, greatest(max(valid_from) + 1, max(valid_to)) AS first_free_day
FROM game_versions
GROUP BY appid
