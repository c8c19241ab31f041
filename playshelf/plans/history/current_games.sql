SELECT * EXCLUDE (valid_to, is_active), count(*) OVER game AS n_active
FROM game_versions
WHERE is_active
WINDOW game AS (PARTITION BY appid)
QUALIFY version_id = max(version_id) OVER game
