-- Shared text: the term counts of a relation `documents`, which has an id, genres and tags.
SELECT id, term, count(*) AS tf
FROM (
    SELECT id, unnest(regexp_split_to_array(regexp_replace(
        lower(array_to_string(genre || tags, ' ')), '[^\pL\pN_\pZ\x09-\x0d\x1c-\x1f\x85]', '', 'g'
    ), '[^\pL\pN_]+')) AS term
    FROM documents
)
WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words)
GROUP BY id, term
