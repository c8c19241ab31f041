-- The current games with their price band and owner band.
-- uses: current_games
SELECT
    *,
    CASE
        WHEN price = 0 THEN 'free'
        WHEN price >= 30 THEN '30_plus'
        WHEN price >= 10 THEN 'under_30'
        WHEN price > 0 THEN 'under_10'
        ELSE 'unknown'
    END AS price_band,
    coalesce(min_owners || '-' || max_owners, 'unknown') AS owner_band
FROM current_games
