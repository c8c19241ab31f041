-- uses: staged_rows, accepted_lines
WITH reloaded AS (
    SELECT appid, ccu, load_date FROM staged_rows WHERE load_date <> DATE '2025-10-14'
    UNION ALL
    SELECT appid, ccu, load_date
    FROM accepted_lines
    WHERE starts_with(file_name, 'processed/games_cleaned_2025-10-14')
        AND load_date = DATE '2025-10-14'
)
SELECT
    load_date,
    count(*) AS n_rows,
    count(DISTINCT appid) AS n_apps,
    coalesce(sum(ccu), 0)::BIGINT AS total_ccu
FROM reloaded
GROUP BY load_date
