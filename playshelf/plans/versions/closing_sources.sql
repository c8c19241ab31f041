-- Shared text: per active version, the rows of a relation `sources` that differ from it.
SELECT
    version_id,
    appid,
    count(*) AS n_sources,
    min(load_date) AS first_date,
    max(load_date) AS last_date
FROM game_versions AS v
JOIN sources AS s USING (appid)
WHERE is_active
    AND (array_to_string(s.tags, ',') <> array_to_string(v.tags, ',') OR ${differs_apart_from_tags})
GROUP BY version_id, appid
