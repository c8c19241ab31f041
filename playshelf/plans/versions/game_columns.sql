-- Shared text: the columns that staging and the versioned table have in common, by type.
SELECT unnest(column_names) AS column_name, data_type
FROM (VALUES
    ('string', ['name', 'developer', 'publisher', 'score_rank', 'owners']),
    ('array<string>', ['genre', 'tags', 'languages']),
    ('bigint', ['appid', 'positive', 'negative', 'min_owners', 'max_owners', 'ccu']),
    ('bigint', ['average_forever', 'average_2weeks', 'median_forever', 'median_2weeks']),
    ('double', ['price', 'initialprice', 'discount'])
) AS types(data_type, column_names)
