WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(${folded_text}, '[^ \t-\r]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, words[place:place + 4] AS shingle
    FROM split, unnest(range(1, greatest(len(words) - 4, sign(len(words))) + 1)) AS places(place)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 4 * count(*) >= 3 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
