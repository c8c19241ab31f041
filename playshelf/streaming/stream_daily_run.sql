-- uses: extract_and_land, staged_rows
WITH snapshots AS (
    SELECT DISTINCT * EXCLUDE (batch) FROM extract_and_land
), staged AS (
    SELECT appid, count(*) AS n_rows
    FROM (SELECT appid FROM staged_rows UNION ALL SELECT appid FROM extract_and_land)
    GROUP BY appid
)
SELECT merged.*, coalesce(n_rows, 0) AS staged_rows
FROM (${merged_snapshots}) AS merged
LEFT JOIN staged USING (appid)
