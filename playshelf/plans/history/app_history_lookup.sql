WITH wanted AS (
    SELECT appid FROM state_lookups WHERE appid IS NOT NULL
    GROUP BY appid ORDER BY count(*) DESC, appid LIMIT 20
)
SELECT
    appid,
    row_number() OVER (PARTITION BY appid ORDER BY valid_from, version_id) AS version_no,
    version_id, name, price, positive, negative, ccu, valid_from, valid_to, is_active
FROM game_versions
JOIN wanted USING (appid)
