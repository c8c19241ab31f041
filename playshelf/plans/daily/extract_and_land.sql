-- uses: validated_catalog, run_records
SELECT (pos - 1) // 200 + 1 AS batch, run_records.*
FROM validated_catalog
JOIN run_records USING (appid)
