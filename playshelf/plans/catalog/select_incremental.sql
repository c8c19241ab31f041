-- uses: validated_catalog
WITH candidates AS (
    SELECT appid, min(pos) AS pos, appid IN (SELECT appid FROM game_versions) AS is_stored
    FROM validated_catalog
    GROUP BY appid
), chosen AS (
    SELECT appid, 'new' AS reason, pos AS place FROM candidates WHERE NOT is_stored
    UNION ALL
    SELECT appid, 'refresh', row_number() OVER (ORDER BY md5(appid::VARCHAR)) AS place
    FROM candidates
    WHERE is_stored
    QUALIFY place <= (SELECT count(DISTINCT appid) // 100 FROM game_versions)
)
SELECT seq, appid, reason, (seq - 1) // 200 + 1 AS batch
FROM (SELECT row_number() OVER (ORDER BY reason, place) AS seq, * FROM chosen)
