-- uses: daily_versions
WITH priced AS (
    SELECT *, lag(price) OVER game AS old_price, min(valid_from) OVER game AS first_start
    FROM daily_versions
    WHERE price IS NOT NULL
    WINDOW game AS (PARTITION BY appid ORDER BY valid_from)
)
SELECT
    appid,
    valid_from AS changed_on,
    old_price,
    price AS new_price,
    100 * (price - old_price) / nullif(old_price, 0) AS change_pct,
    (valid_from - lag(valid_from, 1, first_start) OVER game)::INT AS days_held
FROM priced
WHERE price <> old_price
WINDOW game AS (PARTITION BY appid ORDER BY valid_from)
