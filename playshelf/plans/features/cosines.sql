-- The full similarity matrix of the current games, zeros and the diagonal included.
-- uses: current_games, tfidf_weights
WITH products AS (
    SELECT a.appid, b.appid AS other, sum(a.weight * b.weight) AS score, count(*) AS shared_terms
    FROM tfidf_weights AS a
    JOIN tfidf_weights AS b USING (term)
    GROUP BY ALL
), cells AS (
    SELECT appid, unnest((SELECT list(appid) FROM current_games)) AS other FROM current_games
)
SELECT appid, other, coalesce(score, 0) AS score, coalesce(shared_terms, 0)::INT AS shared_terms
FROM cells
LEFT JOIN products USING (appid, other)
