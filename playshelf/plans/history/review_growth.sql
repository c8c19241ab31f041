-- uses: daily_versions
SELECT
    appid,
    valid_from,
    positive - lag(positive) OVER game AS positive_gain,
    negative - lag(negative) OVER game AS negative_gain,
    (positive_gain + negative_gain) / (valid_from - lag(valid_from) OVER game) AS reviews_per_day,
    positive / nullif(positive + negative, 0) AS positive_share
FROM daily_versions
WHERE positive IS NOT NULL AND negative IS NOT NULL
WINDOW game AS (PARTITION BY appid ORDER BY valid_from)
