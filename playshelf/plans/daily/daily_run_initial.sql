-- uses: validated_catalog, run_records
SELECT * RENAME (load_date AS valid_from), NULL::DATE AS valid_to, true AS is_active
FROM run_records
WHERE appid IN (SELECT appid FROM validated_catalog)
