-- The non-blank lines of finished files, parsed, with their appid and date where those are valid.
WITH parsed AS (
    SELECT line_id, file_name, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM landed_lines
    WHERE ends_with(file_name, '.json') AND regexp_matches(line, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
)
SELECT
    *,
    CASE WHEN json_type(doc, '$.appid') LIKE '%BIGINT'
        THEN try_cast(doc ->> 'appid' AS BIGINT) END AS appid,
    CASE WHEN regexp_full_match(doc ->> 'load_date', '\d{4}-\d{2}-\d{2}')
        THEN try_cast(doc ->> 'load_date' AS DATE) END AS load_date
FROM parsed
