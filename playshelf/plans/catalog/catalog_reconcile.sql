-- uses: catalog_ids
WITH listed AS (
    SELECT appid, count(*) AS times_listed, min(pos) AS first_pos FROM catalog_ids GROUP BY appid
), kept AS (
    SELECT appid, count(*) AS n_versions, bool_or(is_active) AS has_active
    FROM game_versions
    GROUP BY appid
)
SELECT
    appid,
    CASE
        WHEN kept.appid IS NULL THEN 'new'
        WHEN listed.appid IS NULL THEN 'delisted'
        ELSE 'known'
    END AS status,
    coalesce(times_listed, 0) AS times_listed,
    first_pos,
    coalesce(n_versions, 0) AS n_versions,
    coalesce(has_active, false) AS has_active
FROM listed
FULL JOIN kept USING (appid)
