-- uses: daily_versions
WITH steps AS (
    SELECT *, lag(tags) OVER (PARTITION BY appid ORDER BY valid_from) AS old_tags
    FROM daily_versions
    QUALIFY old_tags IS NOT NULL
)
SELECT DISTINCT appid, valid_from AS changed_on, tag, if(tag IN tags, 'added', 'removed') AS change
FROM (SELECT *, unnest(tags || old_tags) AS tag FROM steps)
WHERE (tag IN tags) <> (tag IN old_tags)
