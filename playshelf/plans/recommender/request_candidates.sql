-- Every request that names a game, paired with every other current game and their cosine.
-- uses: name_lookup, cosines, current_games
SELECT
    request_id,
    coalesce(top_n, 5) AS top_n,
    score AS similarity_score,
    (max_price IS NULL OR price <= max_price)
        AND (asked.min_owners IS NULL OR games.min_owners >= asked.min_owners) AS within_limits,
    games.appid, games.name, genre, tags, price, games.min_owners
FROM rec_requests AS asked
JOIN name_lookup USING (request_id)
JOIN cosines ON cosines.appid = name_lookup.appid AND other <> cosines.appid
JOIN current_games AS games ON games.appid = other
