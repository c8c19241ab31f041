-- Shared text: the weights of a relation `documents` under the current games' vocabulary.
-- uses: vocabulary
SELECT id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY id)) AS weight
FROM (${document_terms})
JOIN vocabulary USING (term)
