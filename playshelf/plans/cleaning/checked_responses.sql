-- Every distinct response with its parsed body and the verdict on it.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM detail_responses
)
SELECT
    *,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'unparseable'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN len(json_keys(doc)) = 0 THEN 'empty'
        WHEN (doc -> 'appid')::VARCHAR IN ('999999', '999999.0') THEN 'placeholder'
        ELSE 'valid'
    END AS verdict
FROM parsed
