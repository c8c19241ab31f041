-- uses: clean_records, checked_responses
SELECT clean_records.*, fetched_at
FROM clean_records
JOIN checked_responses USING (response_id, appid)
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) = 1
