-- uses: staged_rows, accepted_lines
SELECT * EXCLUDE (row_id) FROM staged_rows
UNION ALL
SELECT * EXCLUDE (line_id, file_name)
FROM accepted_lines
WHERE starts_with(file_name, 'processed/games_cleaned_2025-10-15')
