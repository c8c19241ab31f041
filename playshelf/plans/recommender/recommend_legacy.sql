WITH documents AS (
    SELECT version_id AS id, name, genre, tags FROM game_versions
), unscaled AS (
    SELECT id, term, tf * (1 + ln(
        (1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))
    )) AS weight, sum(tf) OVER (PARTITION BY term) AS total_count
    FROM (${document_terms})
), weights AS (
    SELECT id, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY id)) AS weight
    FROM (
        SELECT * FROM unscaled QUALIFY dense_rank() OVER (ORDER BY total_count DESC, term) <= 5000
    )
), asked AS (
    SELECT request_id, coalesce(top_n, 5) AS top_n, min(id) AS id
    FROM rec_requests
    LEFT JOIN documents ON lower(name) = lower(game_name)
    GROUP BY ALL
), pairs AS (
    SELECT id, unnest((SELECT list(id) FROM documents)) AS other
    FROM documents
    SEMI JOIN asked USING (id)
)
SELECT
    request_id,
    coalesce(rank - 1, 0) AS rank,
    CASE WHEN other IS NOT NULL THEN 'ok' WHEN asked.id IS NULL THEN 'not_found' ELSE 'empty' END
        AS status,
    other AS version_id,
    name,
    genre,
    tags,
    similarity_score,
    round(similarity_score::DECIMAL(10, 9), 3)::VARCHAR AS score_text
FROM asked
LEFT JOIN (${ranked_pairs}) AS best ON best.id = asked.id AND rank - 1 BETWEEN 1 AND top_n
LEFT JOIN documents ON documents.id = other
