-- uses: current_games, facet_values
WITH tagged AS (
    SELECT appid, value AS tag, count(*) OVER (PARTITION BY value) AS n_uses
    FROM facet_values
    WHERE facet = 'tags'
)
SELECT
    a.tag AS tag_a,
    b.tag AS tag_b,
    count(*) AS n_games,
    count(*) * (SELECT count(*) FROM current_games) / (a.n_uses * b.n_uses) AS lift
FROM tagged AS a
JOIN tagged AS b ON a.appid = b.appid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n_uses, b.n_uses
HAVING count(*) >= 2 AND 200 * count(*) >= (SELECT count(*) FROM current_games)
