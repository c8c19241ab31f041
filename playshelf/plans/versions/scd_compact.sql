WITH states AS (
    SELECT version_id, appid, valid_from, valid_to, is_active, json_array(
        name, genre, tags, positive, negative, developer, publisher, score_rank, owners,
        min_owners, max_owners, average_forever, average_2weeks, median_forever, median_2weeks,
        ccu, price, initialprice, discount, languages
    ) AS state
    FROM (SELECT * REPLACE (list_sort(tags) AS tags) FROM game_versions)
), marked AS (
    SELECT *, (lag(valid_to) OVER game = valid_from AND lag(state) OVER game = state) AS continues
    FROM states
    WINDOW game AS (PARTITION BY appid ORDER BY valid_from, version_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER game AS chain_no
    FROM marked
    WINDOW game AS (PARTITION BY appid ORDER BY valid_from, version_id)
), chains AS (
    SELECT
        first(version_id ORDER BY valid_from, version_id) AS version_id,
        last(valid_to ORDER BY valid_from, version_id) AS valid_to,
        last(is_active ORDER BY valid_from, version_id) AS is_active,
        count(*) AS n_folded
    FROM numbered
    GROUP BY appid, chain_no
)
SELECT *
FROM (SELECT * EXCLUDE (valid_to, is_active) FROM game_versions)
JOIN chains USING (version_id)
