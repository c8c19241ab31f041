-- uses: current_games, term_counts
SELECT
    term,
    (row_number() OVER (ORDER BY sum(tf) DESC, term))::INT AS rank,
    sum(tf)::BIGINT AS total_count,
    count(*) AS doc_count,
    ln((1 + (SELECT count(*) FROM current_games)) / (1 + count(*))) + 1 AS idf
FROM term_counts
GROUP BY term
QUALIFY rank <= 5000
