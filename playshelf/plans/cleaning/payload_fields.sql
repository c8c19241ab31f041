-- One row per valid payload and top-level key.
-- uses: valid_payloads
WITH members AS (
    SELECT
        * EXCLUDE (doc),
        unnest(json_keys(doc)) AS field,
        unnest(json_extract(doc, '$.*')) AS content
    FROM valid_payloads
)
SELECT
    * EXCLUDE (content),
    json_type(content) AS kind,
    content ->> '$' AS spelled,
    content::VARCHAR IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS is_falsy
FROM members
