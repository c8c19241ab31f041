-- Shared text: the versioned table after a close-only merge of a relation `sources`.
SELECT v.* EXCLUDE (version_id) REPLACE (
    coalesce(first_date, valid_to) AS valid_to,
    is_active AND first_date IS NULL AS is_active
)
FROM game_versions AS v
LEFT JOIN (${closing_sources}) USING (version_id)
UNION ALL
SELECT *, NULL, true FROM sources ANTI JOIN game_versions USING (appid)
