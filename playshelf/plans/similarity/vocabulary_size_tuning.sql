-- A game under one vocabulary size is a document of its own, with the id (size, appid).
-- uses: current_games, term_counts, vocabulary, name_lookup
WITH sizes AS (
    SELECT unnest([100, 500, 1000, 5000]) AS size
), weights AS (
    SELECT
        {'size': size, 'appid': appid} AS id,
        {'size': size, 'word': term} AS term,
        tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY size, appid)) AS weight
    FROM term_counts
    JOIN vocabulary USING (term)
    JOIN sizes ON rank <= size
), probes AS (
    SELECT DISTINCT appid, unnest((SELECT list(size) FROM sizes)) AS size FROM name_lookup
), pairs AS (
    SELECT {'size': size, 'appid': appid} AS id, {'size': size, 'appid': candidate} AS other
    FROM (SELECT *, unnest((SELECT list(appid) FROM current_games)) AS candidate FROM probes)
    WHERE candidate <> appid
), neighbors AS (
    SELECT list(id.size) AS found_under
    FROM (${ranked_pairs})
    WHERE rank <= 5
    GROUP BY id.appid, other.appid
)
SELECT
    size AS max_features,
    (SELECT count(*) FROM vocabulary WHERE rank <= size) AS n_terms,
    (SELECT sum(total_count) FROM vocabulary WHERE rank <= size) / (SELECT sum(tf) FROM term_counts)
        AS token_share,
    (SELECT count(*) FROM current_games)
        - (SELECT count(DISTINCT id) FROM weights WHERE id.size = sizes.size) AS n_empty,
    (SELECT avg((size IN found_under)::INT) FROM neighbors WHERE 5000 IN found_under) AS overlap
FROM sizes
