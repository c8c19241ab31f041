-- uses: current_games, facet_values
SELECT
    value AS genre,
    count(*) AS n_games,
    avg(price) AS avg_price,
    median(price) AS median_price,
    sum(positive) FILTER (negative IS NOT NULL) / nullif(sum(positive + negative), 0)
        AS positive_share,
    coalesce(sum(ccu), 0)::BIGINT AS total_ccu
FROM facet_values
JOIN current_games USING (appid)
WHERE facet = 'genre'
GROUP BY value
