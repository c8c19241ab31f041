-- uses: current_games, cosines
WITH asked AS (
    SELECT min(name) AS query_name
    FROM game_versions
    WHERE lower(name) IN (SELECT lower(name) FROM current_games)
), own AS (
    SELECT min(appid) FROM current_games WHERE lower(name) = (SELECT lower(query_name) FROM asked)
), best AS (
    SELECT other AS appid, score, row_number() OVER (ORDER BY round(score, 9) DESC, other) AS rank
    FROM cosines
    WHERE cosines.appid = (FROM own) AND other <> cosines.appid
    QUALIFY rank <= 5
)
SELECT
    query_name,
    coalesce(rank, 0)::INT AS rank,
    CASE WHEN rank > 0 THEN 'ok' WHEN query_name IS NULL THEN 'not_found' ELSE 'empty' END AS status,
    appid, name, genre, tags,
    round(score::DECIMAL(10, 9), 3)::VARCHAR AS score_text
FROM asked
LEFT JOIN (FROM best JOIN current_games USING (appid)) ON true
