-- uses: combined_features
WITH pieces AS (
    SELECT appid, unnest(regexp_split_to_array(f.combined_features, '[^\pL\pN_]+')) AS term
    FROM combined_features AS f
)
SELECT appid, term, count(*) AS tf
FROM pieces
WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words)
GROUP BY appid, term
