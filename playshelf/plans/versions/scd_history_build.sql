-- uses: daily_snapshots
WITH observations AS (SELECT * EXCLUDE (row_id, n_rows) FROM daily_snapshots)
SELECT * RENAME (load_date AS valid_from, next_change AS valid_to), next_change IS NULL AS is_active
FROM (${opening_observations})
