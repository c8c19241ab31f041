-- The fields of valid payloads that cannot be converted.
-- uses: payload_fields
WITH tested AS (
    SELECT
        *,
        regexp_full_match(spelled, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS is_numeric,
        list_bool_and([
            regexp_full_match(piece, '\s*[+-]?\d+\s*') AND try_cast(piece AS BIGINT) IS NOT NULL
            FOR piece IN string_split(replace(spelled, ',', ''), ' .. ')[:2]
        ]) AS is_range
    FROM payload_fields
)
SELECT origin, id, field, appid
FROM tested
WHERE NOT CASE
    WHEN field = 'owners' THEN kind = 'VARCHAR' AND is_range
    WHEN field IN ('price', 'initialprice')
        THEN kind = 'NULL' OR spelled = 'Free to Play' OR is_numeric
    WHEN field = 'discount' THEN is_falsy OR is_numeric
    WHEN field IN ('genre', 'languages') THEN is_falsy OR kind = 'VARCHAR'
    WHEN field IN (
        'positive', 'negative', 'ccu',
        'average_forever', 'average_2weeks', 'median_forever', 'median_2weeks'
    ) THEN kind = 'NULL' OR (kind LIKE '%BIGINT' AND try_cast(spelled AS BIGINT) IS NOT NULL)
    ELSE true
END
