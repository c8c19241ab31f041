-- uses: daily_snapshots
WITH snapshots AS (
    SELECT * EXCLUDE (row_id, n_rows) FROM daily_snapshots WHERE load_date = DATE '2025-10-14'
)
SELECT * FROM (${merged_snapshots})
