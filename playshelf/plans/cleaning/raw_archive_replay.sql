-- uses: flattened_payloads
SELECT id AS line_id, * EXCLUDE (origin, id) FROM flattened_payloads WHERE origin = 'archive'
