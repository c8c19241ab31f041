-- uses: name_lookup, cosines, current_games, tfidf_weights
WITH inputs AS (
    SELECT
        appid,
        greatest(positive, 0) AS liked,
        greatest(negative, 0) AS disliked,
        ln(1 + greatest(average_forever, 0)) AS played
    FROM current_games
), extras AS (
    SELECT
        appid,
        0.3 * coalesce(liked / nullif(liked + disliked, 0), 0) AS reviews,
        0.3 * coalesce(played / nullif(max(played) OVER (), 0), 0) AS playtime,
        (appid IN (SELECT appid FROM tfidf_weights))::INT AS text_length
    FROM inputs
), scored AS (
    SELECT
        request_id,
        top_n,
        b.appid,
        coalesce((score + a.reviews * b.reviews + a.playtime * b.playtime) / nullif(sqrt(
            (a.text_length + a.reviews ** 2 + a.playtime ** 2)
            * (b.text_length + b.reviews ** 2 + b.playtime ** 2)
        ), 0), 0) AS similarity_score
    FROM rec_requests
    JOIN name_lookup USING (request_id)
    JOIN cosines ON cosines.appid = name_lookup.appid AND other <> cosines.appid
    JOIN extras AS a ON a.appid = cosines.appid
    JOIN extras AS b ON b.appid = other
)
SELECT request_id, (row_number() OVER by_score)::INT AS rank, appid, similarity_score
FROM scored
WINDOW by_score AS (PARTITION BY request_id ORDER BY round(similarity_score, 9) DESC, appid)
QUALIFY rank <= coalesce(top_n, 5)
