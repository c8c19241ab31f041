-- The typed record of every valid payload without a malformed field.
-- uses: payload_fields, malformed_fields
WITH payloads AS (
    SELECT
        origin,
        id,
        map(list(field), list(spelled)) AS given,
        map(list(field), list(CASE WHEN NOT is_falsy THEN spelled END)) AS truthy
    FROM payload_fields
    ANTI JOIN malformed_fields USING (origin, id)
    GROUP BY origin, id
), prepared AS (
    SELECT
        *,
        map_concat(
            MAP {
                'positive': '0', 'negative': '0', 'ccu': '0', 'average_forever': '0',
                'average_2weeks': '0', 'median_forever': '0', 'median_2weeks': '0'
            },
            given
        ) AS counts,
        string_split(replace(coalesce(given['owners'], '0'), ',', ''), ' .. ') AS bounds,
        '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$' AS padding
    FROM payloads
    JOIN valid_payloads USING (origin, id)
)
SELECT
    origin,
    id,
    appid,
    given['name'] AS name,
    coalesce([regexp_replace(item, padding, '', 'g') FOR item IN split(truthy['genre'], ',')], [])
        AS genre,
    list_sort(list_distinct([lower(tag) FOR tag IN coalesce(json_keys(doc, '$.tags'), [])]))
        AS tags,
    counts['positive']::BIGINT AS positive,
    counts['negative']::BIGINT AS negative,
    coalesce(truthy['developer'], 'Unknown') AS developer,
    coalesce(truthy['publisher'], 'Unknown') AS publisher,
    coalesce(truthy['score_rank'], 'N/A') AS score_rank,
    given['owners'] AS owners,
    bounds[1]::BIGINT AS min_owners,
    coalesce(bounds[2], bounds[1])::BIGINT AS max_owners,
    counts['average_forever']::BIGINT AS average_forever,
    counts['average_2weeks']::BIGINT AS average_2weeks,
    counts['median_forever']::BIGINT AS median_forever,
    counts['median_2weeks']::BIGINT AS median_2weeks,
    counts['ccu']::BIGINT AS ccu,
    coalesce(nullif(given['price'], 'Free to Play')::DOUBLE / 100, 0) AS price,
    coalesce(nullif(given['initialprice'], 'Free to Play')::DOUBLE / 100, 0) AS initialprice,
    coalesce(truthy['discount']::DOUBLE, 0) AS discount,
    list_filter(
        [regexp_replace(item, padding, '', 'g')
            FOR item IN split(coalesce(truthy['languages'], ''), ',')],
        lambda item: item <> ''
    ) AS languages,
    load_date
FROM prepared
