-- uses: last_responses, validated_catalog, select_incremental, run_records
-- uses: history_ends, current_games
SELECT
    appid,
    reason,
    CASE
        WHEN appid NOT IN (SELECT appid FROM validated_catalog) THEN 'cut_off'
        WHEN reason IS NULL THEN 'not_selected'
        WHEN verdict <> 'valid' THEN verdict
        WHEN s.appid IS NULL THEN 'malformed'
        WHEN s.load_date < first_free_day THEN 'late'
        WHEN first_free_day IS NULL THEN 'inserted'
        WHEN v.appid IS NULL THEN 'reopened'
        WHEN ${differs} THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM last_responses
LEFT JOIN select_incremental USING (appid)
LEFT JOIN run_records AS s USING (appid)
LEFT JOIN history_ends USING (appid)
LEFT JOIN current_games AS v USING (appid)
