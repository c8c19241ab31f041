WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(${folded_text}, '[0-9a-z[:^ascii:]]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, words[place:place + 9] AS run
    FROM split, unnest(range(1, greatest(len(words) - 9, sign(len(words))) + 1)) AS places(place)
    WHERE item_id IS NOT NULL
), runs AS (
    SELECT doc_id, place, words[place:place + n - 1] AS run
    FROM split, (SELECT DISTINCT len(run) AS n FROM windows),
        unnest(range(1, len(words) - n + 2)) AS places(place)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word_no
    FROM runs JOIN windows USING (run)
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(
        string_agg(DISTINCT hits.item_id::VARCHAR, ',' ORDER BY hits.item_id::VARCHAR), ''
    )) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
