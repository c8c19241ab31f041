-- uses: daily_snapshots, current_games, similar_games_all
WITH snapshots AS (
    SELECT * FROM daily_snapshots WHERE load_date = DATE '2025-10-14'
), opened AS (${opening_snapshots}), documents AS (
    SELECT appid AS id, genre, tags FROM opened
    UNION ALL
    SELECT appid, genre, tags FROM current_games ANTI JOIN opened USING (appid)
), weights AS (${document_weights}), pairs AS (
    SELECT * FROM (SELECT id, unnest((SELECT list(id) FROM documents)) AS other FROM documents)
    WHERE other <> id
), updated AS (
    SELECT * RENAME (id AS appid, other AS similar_appid) FROM (${ranked_pairs}) WHERE rank <= 5
)
SELECT updated.*, earlier.appid IS NULL AS changed
FROM updated
LEFT JOIN similar_games_all AS earlier USING (appid, rank, similar_appid)
