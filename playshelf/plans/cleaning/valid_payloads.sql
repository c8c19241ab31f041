-- The valid payloads of responses and of well-formed archived envelopes.
-- uses: checked_responses, landed_documents
SELECT 'response' AS origin, response_id AS id, appid, load_date, doc
FROM checked_responses
WHERE verdict = 'valid'
UNION ALL
SELECT 'archive', line_id, appid, load_date, doc -> 'data'
FROM landed_documents
WHERE starts_with(file_name, 'raw/')
    AND appid IS NOT NULL
    AND load_date IS NOT NULL
    AND len(json_keys(doc, '$.data')) > 0
    AND coalesce((doc -> '$.data.appid')::VARCHAR, '') NOT IN ('999999', '999999.0')
