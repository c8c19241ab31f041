"""DataFrame-to-DataFrame transformations, independent of storage paths.

- shared utilities: `relational`
- selecting and fetching ids: `catalog`, `responses`, `selection`
- cleaning and loading: `payloads`, `drift`, `lines`, `evolution`, `quality`
- maintaining history: `merge`, `close_only_merge`, `maintenance`
- querying history: `temporal`, `trends`, `summaries`
- vectors: `tfidf`, `embeddings`, `segments`, `term_sums`
- similarity: `neighbors`, `tiles`, `blocks`, `families`, `similar_lists`, `names`, `recommend`
"""
