-- Every page with its parsed document, null unless the body is JSON.
SELECT page_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM catalog_pages
