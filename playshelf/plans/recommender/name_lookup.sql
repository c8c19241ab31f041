-- uses: current_games
SELECT
    request_id,
    if(count(appid) > 0, 'found', 'not_found') AS status,
    min(appid) AS appid,
    arg_min(name, appid) AS name,
    count(appid) AS n_matches
FROM rec_requests
LEFT JOIN current_games ON lower(name) = lower(game_name)
GROUP BY request_id
