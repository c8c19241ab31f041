-- uses: name_lookup, cosines
SELECT other AS appid, cosines.appid AS query_appid, score AS similarity_score, shared_terms
FROM cosines
WHERE cosines.appid = (
    SELECT appid FROM name_lookup WHERE status = 'found'
    GROUP BY appid ORDER BY count(*) DESC, appid LIMIT 1
)
