-- The last written version of every game and start date.
SELECT *
FROM game_versions
QUALIFY version_id = max(version_id) OVER (PARTITION BY appid, valid_from)
