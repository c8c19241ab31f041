-- uses: current_games
WITH publishers AS (
    SELECT
        coalesce(publisher, 'Unknown') AS publisher,
        count(*) AS n_games,
        coalesce(sum(min_owners + max_owners), 0) / 2 AS est_owners,
        first(appid ORDER BY ccu DESC NULLS LAST, appid) AS top_appid
    FROM current_games
    GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY est_owners DESC) AS rank FROM publishers
