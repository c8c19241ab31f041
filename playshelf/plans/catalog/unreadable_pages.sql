-- uses: catalog_documents
SELECT
    page_id,
    CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'not_json' ELSE 'no_list' END
        AS problem,
    body
FROM catalog_documents
WHERE json_type(doc, '$.applist.apps') IS DISTINCT FROM 'ARRAY'
