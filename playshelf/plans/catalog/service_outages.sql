-- uses: refetch_queue
WITH attempts AS (
    SELECT DISTINCT
        response_id,
        appid,
        floor(epoch_ms(fetched_at) / 900000) AS slot,
        coalesce(http_status IN (429, 500, 502, 503, 504), true) AS failed
    FROM detail_responses
), bad_slots AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS outage
    FROM attempts
    GROUP BY slot
    HAVING avg(failed::INT) >= 0.5
)
SELECT
    to_timestamp(min(slot) * 900) AS started_at,
    to_timestamp((max(slot) + 1) * 900) AS ended_at,
    count(*) AS n_responses,
    count(*) FILTER (failed) AS n_failures,
    count(DISTINCT appid) FILTER (failed) AS n_apps,
    count(DISTINCT refetch_queue.appid) FILTER (failed) AS n_apps_pending
FROM attempts
JOIN bad_slots USING (slot)
LEFT JOIN refetch_queue USING (appid)
GROUP BY outage
