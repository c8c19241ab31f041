-- uses: daily_versions
WITH marked AS (
    SELECT
        *,
        min(valid_from) FILTER (coalesce(discount, 0) <= 0)
            OVER (PARTITION BY appid ORDER BY valid_from DESC) AS end_date
    FROM daily_versions
)
SELECT
    appid,
    min(valid_from) AS start_date,
    end_date,
    (end_date - start_date)::INT AS days,
    count(*) AS n_versions,
    max(discount) AS max_discount,
    min(price) AS min_price
FROM marked
WHERE discount > 0
GROUP BY appid, end_date
