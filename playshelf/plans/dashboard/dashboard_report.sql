-- uses: banded_games, facet_values
WITH members AS (
    SELECT appid, 'catalog' AS panel, 'all' AS label FROM banded_games
    UNION ALL SELECT appid, rtrim(facet, 's'), value FROM facet_values
    UNION ALL SELECT appid, 'publisher', coalesce(publisher, 'Unknown') FROM banded_games
    UNION ALL SELECT appid, 'price_band', price_band FROM banded_games
    UNION ALL SELECT appid, 'owner_band', owner_band FROM banded_games
)
SELECT
    panel,
    (row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label))::INT AS rank,
    label,
    count(*) AS n_games,
    count(*) FILTER (price = 0) AS n_free,
    count(*) FILTER (discount > 0) AS n_on_sale,
    avg(price) AS avg_price,
    avg(average_forever) AS avg_playtime,
    sum(positive) FILTER (negative IS NOT NULL) / nullif(sum(positive + negative), 0)
        AS positive_share,
    coalesce(sum(min_owners + max_owners), 0) / 2 AS est_owners,
    coalesce(sum(ccu), 0)::BIGINT AS total_ccu,
    first(appid ORDER BY ccu DESC NULLS LAST, appid) AS top_appid,
    first(name ORDER BY ccu DESC NULLS LAST, appid) AS top_name,
    count(*) / (SELECT count(*) FROM banded_games) AS share_of_games
FROM members
JOIN banded_games USING (appid)
GROUP BY panel, label
