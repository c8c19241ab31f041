-- uses: catalog_ids, payload_validation
WITH fetches AS (
    SELECT
        appid,
        first(response_id ORDER BY fetched_at DESC, response_id DESC) AS response_id,
        count(DISTINCT response_id) AS n_responses
    FROM detail_responses
    GROUP BY appid
)
SELECT
    ids.appid,
    fetches.response_id,
    coalesce(verdict, 'no_response') AS verdict,
    coalesce(n_responses, 0) AS n_responses
FROM (SELECT DISTINCT appid FROM catalog_ids) AS ids
LEFT JOIN fetches USING (appid)
LEFT JOIN payload_validation USING (response_id)
