-- uses: staged_rows
WITH sources AS (SELECT * FROM staged_rows)
SELECT * FROM (${closing_sources}) WHERE n_sources > 1
