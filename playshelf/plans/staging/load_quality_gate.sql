-- uses: landed_documents, accepted_lines
WITH checked AS (
    SELECT
        line_id,
        [
            CASE WHEN discount > 100 THEN 'bad_discount' END,
            CASE WHEN least(
                positive, negative, min_owners, max_owners, average_forever, average_2weeks,
                median_forever, median_2weeks, ccu, price, initialprice, discount
            ) < 0 THEN 'negative_value' END,
            CASE WHEN 'NULL' IN json_type(to_json(accepted_lines), '$.*') THEN 'null_value' END,
            CASE WHEN min_owners > max_owners THEN 'owners_reversed' END
        ] AS outcomes
    FROM accepted_lines
)
SELECT
    line_id,
    file_name,
    coalesce([outcome FOR outcome IN outcomes IF outcome IS NOT NULL], ['unreadable'])
        AS failed_checks,
    len(failed_checks) = 0 AS loaded
FROM landed_documents
LEFT JOIN checked USING (line_id)
WHERE starts_with(file_name, 'processed/')
