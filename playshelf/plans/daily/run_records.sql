-- The record that the run of 2025-10-24 makes for each listed id whose last response is clean.
-- uses: clean_records, last_responses
SELECT * EXCLUDE (response_id) REPLACE (DATE '2025-10-24' AS load_date)
FROM clean_records
SEMI JOIN last_responses USING (response_id)
