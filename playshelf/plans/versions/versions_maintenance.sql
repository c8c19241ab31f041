-- uses: scd_repair
WITH game_versions AS (SELECT * EXCLUDE (repaired) FROM scd_repair)
SELECT * EXCLUDE (n_folded) FROM (${scd_compact})
