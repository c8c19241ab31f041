-- uses: daily_run_incremental, select_incremental, run_records
SELECT
    *,
    (appid IN (SELECT appid FROM run_records JOIN select_incremental USING (appid)))::BIGINT
        AS staged_rows
FROM daily_run_incremental
