-- uses: current_games, cosines
WITH RECURSIVE links AS MATERIALIZED (
    SELECT appid, other FROM cosines WHERE round(score, 9) >= 0.9
), reached AS (
    SELECT appid, appid AS member FROM current_games
    UNION
    SELECT reached.appid, other FROM reached JOIN links ON links.appid = member
)
SELECT appid, min(member) AS family_id, count(*) AS family_size FROM reached GROUP BY appid
