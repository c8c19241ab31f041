-- uses: staged_rows
SELECT * REPLACE (list_sort(tags) AS tags), count(*) OVER same_day AS n_rows
FROM staged_rows
WINDOW same_day AS (PARTITION BY appid, load_date)
QUALIFY row_id = max(row_id) OVER same_day
