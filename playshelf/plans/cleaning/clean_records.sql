-- uses: flattened_payloads
SELECT id AS response_id, * EXCLUDE (origin, id) FROM flattened_payloads WHERE origin = 'response'
