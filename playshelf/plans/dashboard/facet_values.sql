-- One row per current game and distinct non-empty item of each of its lists.
-- uses: current_games
SELECT DISTINCT *
FROM (
    SELECT appid, 'genre' AS facet, unnest(genre) AS value FROM current_games
    UNION ALL SELECT appid, 'tags', unnest(tags) FROM current_games
    UNION ALL SELECT appid, 'languages', unnest(languages) FROM current_games
)
WHERE value <> ''
