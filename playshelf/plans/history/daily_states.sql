-- The version that each game had on each day of the recorded history.
SELECT day::DATE AS day, game_versions.*
FROM generate_series(DATE '2025-07-19', DATE '2025-09-30', INTERVAL 1 DAY) AS calendar(day)
JOIN game_versions ON valid_from <= day AND day < coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY day, appid ORDER BY valid_from DESC, version_id DESC) = 1
