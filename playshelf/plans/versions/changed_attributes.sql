-- Shared text: the sorted names of the attributes in which the rows s and v differ.
list_filter([
    CASE WHEN s.average_2weeks <> v.average_2weeks THEN 'average_2weeks' END,
    CASE WHEN s.average_forever <> v.average_forever THEN 'average_forever' END,
    CASE WHEN s.ccu <> v.ccu THEN 'ccu' END,
    CASE WHEN s.developer <> v.developer THEN 'developer' END,
    CASE WHEN s.discount <> v.discount THEN 'discount' END,
    CASE WHEN array_to_string(s.genre, ',') <> array_to_string(v.genre, ',') THEN 'genre' END,
    CASE WHEN s.initialprice <> v.initialprice THEN 'initialprice' END,
    CASE WHEN array_to_string(s.languages, ',') <> array_to_string(v.languages, ',')
        THEN 'languages' END,
    CASE WHEN s.max_owners <> v.max_owners THEN 'max_owners' END,
    CASE WHEN s.median_2weeks <> v.median_2weeks THEN 'median_2weeks' END,
    CASE WHEN s.median_forever <> v.median_forever THEN 'median_forever' END,
    CASE WHEN s.min_owners <> v.min_owners THEN 'min_owners' END,
    CASE WHEN s.name <> v.name THEN 'name' END,
    CASE WHEN s.negative <> v.negative THEN 'negative' END,
    CASE WHEN s.owners <> v.owners THEN 'owners' END,
    CASE WHEN s.positive <> v.positive THEN 'positive' END,
    CASE WHEN s.price <> v.price THEN 'price' END,
    CASE WHEN s.publisher <> v.publisher THEN 'publisher' END,
    CASE WHEN s.score_rank <> v.score_rank THEN 'score_rank' END,
    CASE WHEN array_to_string(list_sort(s.tags), ',') <> array_to_string(list_sort(v.tags), ',')
        THEN 'tags' END
], lambda attribute: attribute IS NOT NULL)
