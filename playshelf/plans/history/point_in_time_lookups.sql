SELECT
    lookup_id,
    asked.appid,
    as_of,
    CASE
        WHEN asked.appid IS NULL OR as_of IS NULL THEN 'invalid'
        WHEN asked.appid NOT IN (SELECT appid FROM game_versions) THEN 'unknown_game'
        WHEN version_id IS NULL THEN 'not_covered'
        ELSE 'found'
    END AS status,
    version_id, name, price, discount, positive, negative, owners
FROM state_lookups AS asked
LEFT JOIN game_versions AS v
    ON v.appid = asked.appid AND valid_from <= as_of AND as_of < coalesce(valid_to, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY valid_from DESC, version_id DESC) = 1
