-- uses: select_incremental, run_records
WITH snapshots AS (SELECT * FROM run_records SEMI JOIN select_incremental USING (appid))
SELECT * FROM (${merged_snapshots})
