-- uses: staged_rows, select_incremental, last_responses, run_records
WITH sources AS (
    WITH batches AS (
        SELECT batch, bool_and(bool_or(verdict = 'valid')) OVER (ORDER BY batch) AS written
        FROM select_incremental
        JOIN last_responses USING (appid)
        GROUP BY batch
    )
    SELECT * EXCLUDE (row_id) FROM staged_rows
    UNION ALL
    SELECT *
    FROM run_records
    WHERE appid IN (SELECT appid FROM select_incremental JOIN batches USING (batch) WHERE written)
)
SELECT * FROM (${merged_sources})
