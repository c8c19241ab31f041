-- uses: catalog_ids, last_responses
WITH head AS (
    SELECT
        count(*) AS n,
        count(*) FILTER (pos <= 100) AS sampled,
        count(*) FILTER (pos <= 100 AND verdict = 'valid') AS n_valid
    FROM catalog_ids
    JOIN last_responses USING (appid)
)
SELECT pos, appid, n_valid / sampled AS success_rate
FROM catalog_ids
JOIN head ON 2 * pos * sampled <= 3 * n * n_valid
