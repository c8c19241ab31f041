-- uses: daily_states
SELECT
    calendar.day::DATE AS day,
    count(appid) AS n_games,
    count(*) FILTER (discount > 0) AS n_on_sale,
    count(*) FILTER (price = 0) AS n_free,
    avg(price) AS avg_price,
    coalesce(sum(ccu), 0)::BIGINT AS total_ccu
FROM generate_series(DATE '2025-07-19', DATE '2025-09-30', INTERVAL 1 DAY) AS calendar(day)
LEFT JOIN daily_states ON daily_states.day = calendar.day
GROUP BY calendar.day
