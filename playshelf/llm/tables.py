"""Read tables from a data directory. Each is a Parquet file or directory named `<name>.parquet`.

- `documents`: `doc_id`, `text`, and any additional columns
- `labels`: `doc_id` and the `quality` and `toxic` flags, for a subset of the documents
- `benchmark`: `item_id`, `text`
- `embeddings`: `vec_id`, `embedding`
- `conversations`: `conv_id`, `turn`, `role`, `text`
"""

from pyspark.sql import DataFrame, SparkSession

from playshelf.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))
