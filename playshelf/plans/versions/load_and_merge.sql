-- uses: accepted_lines
WITH snapshots AS (
    SELECT * EXCLUDE (line_id, file_name) REPLACE (list_sort(tags) AS tags)
    FROM accepted_lines
    WHERE starts_with(file_name, 'processed/games_cleaned_2025-10-15')
        AND load_date = DATE '2025-10-15'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY appid)
)
SELECT * FROM (${merged_snapshots})
