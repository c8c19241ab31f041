-- uses: validated_catalog, select_incremental
WITH parsed AS (
    SELECT
        run_id,
        run_date,
        CASE WHEN json_valid(coalesce(conf, '{}')) THEN coalesce(conf, '{}')::JSON END AS doc,
        ['null', 'false', '0', '0.0', '""', '[]', '{}'] AS falsy
    FROM run_configs
), options AS (
    SELECT
        run_id,
        run_date,
        CASE WHEN json_type(doc, '$.max_apps') = 'UBIGINT'
            THEN nullif(try_cast(doc ->> 'max_apps' AS BIGINT), 0) END AS max_apps,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
            WHEN max_apps IS NULL AND (doc -> 'max_apps')::VARCHAR NOT IN falsy THEN 'invalid'
            WHEN (doc -> 'is_initial_load')::VARCHAR NOT IN falsy THEN 'initial'
            ELSE 'incremental'
        END AS mode
    FROM parsed
), queues AS (
    SELECT 'initial' AS mode, pos, appid FROM validated_catalog
    UNION ALL
    SELECT 'incremental', seq, appid FROM select_incremental
)
SELECT
    run_id,
    run_date,
    options.mode,
    max_apps,
    CASE WHEN options.mode <> 'invalid' THEN count(pos) END AS n_ids,
    (n_ids + 199) // 200 AS n_batches,
    arg_max(appid, pos) AS last_appid
FROM options
LEFT JOIN queues ON queues.mode = options.mode AND pos <= coalesce(max_apps, pos)
GROUP BY run_id, run_date, options.mode, max_apps
