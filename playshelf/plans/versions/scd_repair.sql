-- uses: daily_versions
WITH ordered AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY appid ORDER BY valid_from) AS next_start
    FROM daily_versions
)
SELECT
    * EXCLUDE (next_start) REPLACE (next_start AS valid_to, next_start IS NULL AS is_active),
    valid_to IS DISTINCT FROM next_start OR is_active <> (next_start IS NULL) AS repaired
FROM ordered
