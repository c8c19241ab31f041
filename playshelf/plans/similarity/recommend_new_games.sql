-- uses: daily_snapshots, current_games
WITH new_games AS (
    SELECT appid AS id, genre, tags
    FROM daily_snapshots
    ANTI JOIN game_versions USING (appid)
    QUALIFY load_date = max(load_date) OVER (PARTITION BY appid)
), documents AS (
    SELECT * FROM new_games UNION ALL SELECT appid, genre, tags FROM current_games
), weights AS (${document_weights}), pairs AS (
    SELECT id, unnest((SELECT list(appid) FROM current_games)) AS other FROM new_games
)
SELECT * RENAME (id AS appid, other AS similar_appid) FROM (${ranked_pairs}) WHERE rank <= 5
