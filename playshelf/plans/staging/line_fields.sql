-- One row per cleaned line and top-level key that is not null.
-- uses: landed_documents
WITH members AS (
    SELECT line_id, unnest(json_keys(doc)) AS field, unnest(json_extract(doc, '$.*')) AS content
    FROM landed_documents
    WHERE starts_with(file_name, 'processed/') AND json_type(doc) = 'OBJECT'
)
SELECT
    *,
    json_type(content) AS kind,
    kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
    kind LIKE '%BIGINT' AND try_cast(content::VARCHAR AS BIGINT) IS NOT NULL AS is_integer
FROM members
WHERE kind <> 'NULL'
