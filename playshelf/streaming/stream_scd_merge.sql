-- uses: scd_merge_backlog
SELECT * FROM scd_merge_backlog
