WITH games AS (
    SELECT appid, max(valid_from) AS last_start, bool_or(is_active) AS has_active
    FROM game_versions
    GROUP BY appid
), weeks AS (
    SELECT
        (greatest(DATE '2025-10-24' - greatest(last_start, last_load), 0) // 7)::INT AS age_weeks,
        count(*) AS n_games,
        count(*) FILTER (NOT has_active) AS n_without_active
    FROM games
    LEFT JOIN (SELECT appid, max(load_date) AS last_load FROM staged_games GROUP BY appid)
        USING (appid)
    GROUP BY age_weeks
)
SELECT *, sum(n_games) OVER (ORDER BY age_weeks DESC) / sum(n_games) OVER () AS share_this_old
FROM weeks
