-- uses: validated_catalog, last_responses
WITH batches AS (
    SELECT
        (pos - 1) // 200 + 1 AS batch,
        arg_min(appid, pos) AS first_appid,
        count(*) AS n_ids,
        count(*) FILTER (verdict = 'valid') AS n_valid
    FROM validated_catalog
    JOIN last_responses USING (appid)
    GROUP BY batch
)
SELECT *, min(n_valid) OVER (ORDER BY batch) > 0 AS written
FROM batches
