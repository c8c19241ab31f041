-- uses: valid_payloads, payload_fields
WITH expected AS (
    SELECT * EXCLUDE (doc)
    FROM valid_payloads
    JOIN (SELECT DISTINCT origin, field FROM payload_fields) USING (origin)
    WHERE origin = 'response'
)
SELECT
    field AS payload_key,
    CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS n_responses,
    count(DISTINCT expected.appid) AS n_apps,
    min(expected.load_date) AS first_date
FROM expected
LEFT JOIN payload_fields USING (origin, id, field)
GROUP BY ALL
