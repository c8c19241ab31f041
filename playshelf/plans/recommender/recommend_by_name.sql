-- uses: name_lookup, request_candidates
WITH best AS (
    SELECT *, row_number() OVER by_score AS rank
    FROM request_candidates
    WINDOW by_score AS (PARTITION BY request_id ORDER BY round(similarity_score, 9) DESC, appid)
    QUALIFY rank <= top_n
)
SELECT
    request_id,
    coalesce(rank, 0)::INT AS rank,
    CASE WHEN rank > 0 THEN 'ok' WHEN status = 'found' THEN 'empty' ELSE status END AS status,
    best.appid, best.name, genre, tags, similarity_score
FROM name_lookup
LEFT JOIN best USING (request_id)
