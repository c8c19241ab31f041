-- Shared text: the rows of a relation `observations` that open a version, and when each ends.
WITH RECURSIVE successors AS (
    SELECT appid, v.load_date, min(s.load_date) AS next_change
    FROM observations AS v
    JOIN observations AS s USING (appid)
    WHERE s.load_date > v.load_date AND (${differs})
    GROUP BY ALL
), starts AS (
    SELECT appid, min(load_date) AS load_date FROM observations GROUP BY appid
    UNION ALL
    SELECT appid, next_change FROM starts JOIN successors USING (appid, load_date)
)
SELECT *
FROM observations
SEMI JOIN starts USING (appid, load_date)
LEFT JOIN successors USING (appid, load_date)
