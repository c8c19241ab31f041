"""Training data preparation for language models. Nothing else in the library depends on it.

- Filtering: `quality`, `language_model`, `decontamination`
- Deduplication and search: `near_duplicates`, `repeated_passages`, `vector_search`
- Text transformation: `personal_data`, `chat`
- Tokenization and packing: `token_counts` (with `transducers`), `packing` (with `packing_plan`)
- Shared helpers: `frames` for DataFrames, `arrays` and `words` for batches inside tasks
- `queries` applies each operator to the tables in a data directory
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
