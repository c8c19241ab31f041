-- The cleaned lines whose every known key fits its staging column, as typed records.
-- uses: landed_documents, line_fields
WITH misfits AS (
    SELECT line_id
    FROM line_fields
    WHERE NOT CASE
        WHEN field IN ('genre', 'tags', 'languages') THEN kind = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(content, '$[*]'))
        WHEN field IN ('name', 'developer', 'publisher', 'score_rank', 'owners')
            THEN kind = 'VARCHAR' OR is_number
        WHEN field IN ('price', 'initialprice', 'discount') THEN is_number
        WHEN field IN (
            'positive', 'negative', 'min_owners', 'max_owners', 'ccu',
            'average_forever', 'average_2weeks', 'median_forever', 'median_2weeks'
        ) THEN is_integer
        ELSE true
    END
), typed AS (
    SELECT
        line_id,
        file_name,
        appid,
        unnest(json_transform(doc, '{
            "name": "VARCHAR", "genre": ["VARCHAR"], "tags": ["VARCHAR"],
            "positive": "BIGINT", "negative": "BIGINT",
            "developer": "VARCHAR", "publisher": "VARCHAR", "score_rank": "VARCHAR",
            "owners": "VARCHAR", "min_owners": "BIGINT", "max_owners": "BIGINT",
            "average_forever": "BIGINT", "average_2weeks": "BIGINT",
            "median_forever": "BIGINT", "median_2weeks": "BIGINT", "ccu": "BIGINT",
            "price": "DOUBLE", "initialprice": "DOUBLE", "discount": "DOUBLE",
            "languages": ["VARCHAR"]
        }')),
        load_date
    FROM landed_documents
    ANTI JOIN misfits USING (line_id)
    WHERE starts_with(file_name, 'processed/') AND appid IS NOT NULL AND load_date IS NOT NULL
)
SELECT * REPLACE (
    coalesce(genre, []) AS genre, coalesce(tags, []) AS tags, coalesce(languages, []) AS languages
)
FROM typed
