-- uses: malformed_fields
SELECT id AS response_id, field, appid FROM malformed_fields WHERE origin = 'response'
