WITH ordered AS (
    SELECT
        *, lead(valid_from) OVER (PARTITION BY appid ORDER BY valid_from, version_id) AS next_start
    FROM game_versions
)
SELECT
    appid,
    count(*) AS n_versions,
    count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (valid_to < valid_from) AS n_inverted,
    count(*) FILTER (is_active = (valid_to IS NOT NULL)) AS n_flag_errors,
    count(*) FILTER (next_start = valid_from) AS n_duplicates,
    count(*) FILTER (next_start > valid_from AND coalesce(valid_to > next_start, true))
        AS n_overlaps,
    count(*) FILTER (next_start > valid_from AND valid_to < next_start) AS n_gaps
FROM ordered
GROUP BY appid
HAVING n_active <> 1 OR n_inverted + n_flag_errors + n_duplicates + n_overlaps + n_gaps > 0
