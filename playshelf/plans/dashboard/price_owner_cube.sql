-- uses: banded_games
SELECT
    coalesce(price_band, 'all') AS price_band,
    coalesce(owner_band, 'all') AS owner_band,
    count(*) AS n_games,
    avg(average_forever) AS avg_playtime
FROM banded_games
GROUP BY CUBE (banded_games.price_band, banded_games.owner_band)
