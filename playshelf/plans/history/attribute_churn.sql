-- uses: daily_versions
WITH steps AS (
    SELECT s.appid, ${changed_attributes} AS changed
    FROM daily_versions AS s
    ASOF JOIN daily_versions AS v ON s.appid = v.appid AND s.valid_from > v.valid_from
)
SELECT
    attribute,
    count(*) AS n_versions,
    count(*) FILTER (len(changed) <= 1) AS n_sole_cause,
    count(DISTINCT appid) AS n_games
FROM (SELECT *, unnest(if(len(changed) = 0, ['nothing'], changed)) AS attribute FROM steps)
GROUP BY attribute
