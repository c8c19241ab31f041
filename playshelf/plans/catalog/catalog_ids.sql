-- uses: catalog_documents
WITH entries AS (
    SELECT page_id, unnest(apps) AS entry, generate_subscripts(apps, 1) AS place
    FROM (SELECT page_id, json_extract(doc, '$.applist.apps[*]') AS apps FROM catalog_documents)
), ids AS (
    SELECT page_id, place, try_cast(entry ->> 'appid' AS BIGINT) AS appid
    FROM entries
    WHERE json_type(entry, '$.appid') IN ('BIGINT', 'UBIGINT')
)
SELECT row_number() OVER (ORDER BY page_id, place) AS pos, appid
FROM ids
WHERE appid <> 0
