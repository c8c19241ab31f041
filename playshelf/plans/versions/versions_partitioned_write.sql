SELECT
    valid_from,
    count(*) AS n_rows,
    count(*) FILTER (is_active) AS n_active,
    count(DISTINCT appid) AS n_apps,
    min(appid) AS min_appid,
    max(appid) AS max_appid,
    sum(len(tags))::BIGINT AS n_tags
FROM game_versions
GROUP BY valid_from
