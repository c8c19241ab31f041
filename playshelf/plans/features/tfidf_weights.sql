-- uses: term_counts, vocabulary
WITH unscaled AS (
    SELECT
        appid, term, tf * idf AS weight,
        sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY appid)) AS norm
    FROM term_counts
    JOIN vocabulary USING (term)
)
SELECT * REPLACE (weight / norm AS weight) FROM unscaled
