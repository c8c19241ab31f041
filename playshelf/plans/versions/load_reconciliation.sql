-- uses: accepted_lines, daily_snapshots
WITH landed AS (
    SELECT * EXCLUDE (line_id, file_name) REPLACE (list_sort(tags) AS tags),
        count(*) OVER same_day AS n_landed
    FROM accepted_lines
    WINDOW same_day AS (PARTITION BY appid, load_date)
    QUALIFY line_id = max(line_id) OVER same_day
), agreeing AS (
    SELECT appid, load_date, true AS agrees
    FROM (
        SELECT * EXCLUDE (n_landed) FROM landed
        INTERSECT SELECT * EXCLUDE (row_id, n_rows) FROM daily_snapshots
    )
), states AS (
    SELECT days.*, version_id
    FROM (SELECT appid, load_date FROM landed UNION SELECT appid, load_date FROM daily_snapshots)
        AS days
    LEFT JOIN game_versions AS v ON v.appid = days.appid
        AND valid_from <= load_date AND (valid_to IS NULL OR load_date < valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY days.appid, load_date ORDER BY valid_from DESC, version_id DESC
    ) = 1
)
SELECT
    states.*,
    coalesce(landed.n_landed, 0) AS n_landed,
    coalesce(n_rows, 0) AS n_staged,
    CASE
        WHEN row_id IS NULL THEN 'not_staged' WHEN landed.n_landed IS NULL THEN 'not_landed'
        WHEN agrees THEN 'equal' ELSE 'differs'
    END AS load_status,
    CASE
        WHEN row_id IS NULL THEN 'not_staged' WHEN v.version_id IS NULL THEN 'not_covered'
        WHEN ${differs} THEN 'differs' ELSE 'equal'
    END AS merge_status
FROM states
LEFT JOIN landed USING (appid, load_date)
LEFT JOIN agreeing USING (appid, load_date)
LEFT JOIN daily_snapshots AS s USING (appid, load_date)
LEFT JOIN game_versions AS v ON v.version_id = states.version_id
