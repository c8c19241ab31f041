-- uses: cosines
SELECT
    appid,
    (row_number() OVER by_score)::INT AS rank,
    other AS similar_appid,
    score AS similarity_score
FROM cosines
WHERE other <> appid
WINDOW by_score AS (PARTITION BY appid ORDER BY round(score, 9) DESC, other)
QUALIFY rank <= 5
