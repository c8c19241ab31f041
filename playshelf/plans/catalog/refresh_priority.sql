-- uses: name_lookup
WITH games AS (
    SELECT
        appid,
        greatest(DATE '2025-10-24' - greatest(last_start, last_load), 0)::INT AS age_days,
        coalesce(n_asked, 0) AS n_lookups,
        coalesce(n_named, 0) AS n_requests,
        age_days * (1 + n_lookups + n_requests) AS priority
    FROM (SELECT appid, max(valid_from) AS last_start FROM game_versions GROUP BY appid)
    LEFT JOIN (SELECT appid, max(load_date) AS last_load FROM staged_games GROUP BY appid)
        USING (appid)
    LEFT JOIN (SELECT appid, count(*) AS n_asked FROM state_lookups GROUP BY appid) USING (appid)
    LEFT JOIN (SELECT appid, count(*) AS n_named FROM name_lookup GROUP BY appid) USING (appid)
), queue AS (
    SELECT row_number() OVER (ORDER BY priority DESC, appid) AS rank, * FROM games
)
SELECT *, (rank - 1) // greatest(count(*) OVER () // 100, 1) + 1 AS run_no
FROM queue
