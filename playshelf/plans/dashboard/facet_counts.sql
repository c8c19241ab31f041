-- uses: current_games, facet_values
SELECT
    facet,
    (row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, value))::INT AS rank,
    value,
    count(*) AS n_games,
    count(*) / (SELECT count(*) FROM current_games) AS share
FROM facet_values
GROUP BY facet, value
QUALIFY rank <= 100
