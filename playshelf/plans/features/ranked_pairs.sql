-- Shared text: the rows of a relation `pairs` (id, other), ranked by the cosine of their `weights`.
SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY round(coalesce(product, 0), 9) DESC, other))::INT
        AS rank,
    other,
    coalesce(product, 0) AS similarity_score
FROM pairs
LEFT JOIN (
    SELECT a.id, b.id AS other, sum(a.weight * b.weight) AS product
    FROM weights AS a
    JOIN weights AS b USING (term)
    WHERE a.id IN (SELECT id FROM pairs)
    GROUP BY ALL
) USING (id, other)
