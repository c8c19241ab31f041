WITH attempts AS (
    SELECT
        *,
        bool_and(coalesce(http_status IN (429, 500, 502, 503, 504), true))
            OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) AS in_final_run
    FROM (SELECT DISTINCT response_id, appid, fetched_at, http_status FROM detail_responses)
)
SELECT
    appid,
    count(*) AS failures,
    min(fetched_at) AS failing_since,
    last(http_status ORDER BY fetched_at, response_id) AS last_status,
    count(*) > 5 AS exhausted
FROM attempts
WHERE in_final_run
GROUP BY appid
