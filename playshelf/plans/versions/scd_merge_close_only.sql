-- uses: staged_rows
WITH sources AS (SELECT * EXCLUDE (row_id) FROM staged_rows)
SELECT * FROM (${merged_sources})
