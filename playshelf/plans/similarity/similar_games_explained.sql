-- uses: similar_games_all, tfidf_weights
WITH shared AS (
    SELECT
        listed.appid,
        similar_appid,
        list(own.term ORDER BY round(own.weight * other.weight, 9) DESC, own.term) AS terms
    FROM similar_games_all AS listed
    JOIN tfidf_weights AS own ON own.appid = listed.appid
    JOIN tfidf_weights AS other ON other.appid = similar_appid AND other.term = own.term
    GROUP BY ALL
)
SELECT similar_games_all.*, coalesce(terms, []) AS shared_terms
FROM similar_games_all
LEFT JOIN shared USING (appid, similar_appid)
