-- uses: current_games, similar_games_all
WITH listings AS (SELECT * FROM similar_games_all WHERE round(similarity_score, 9) > 0)
SELECT
    games.appid,
    count(inbound.rank) AS times_recommended,
    count(*) FILTER (inbound.rank = 1) AS times_first,
    count(outbound.rank) AS n_mutual
FROM current_games AS games
LEFT JOIN listings AS inbound ON inbound.similar_appid = games.appid
LEFT JOIN listings AS outbound
    ON outbound.appid = games.appid AND outbound.similar_appid = inbound.appid
GROUP BY games.appid
