"""Pretrained word vectors in the text format used by word2vec, GloVe and fastText."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim, size, split


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines of a word followed by its vector into `term` and `embedding` columns.

    The optional header line (vocabulary size and vector dimension) is skipped.
    """
    lines_df = spark.read.text(path).select(split(rtrim("value"), " ").alias("fields"))
    embedding = F.slice("fields", 2, size("fields")).cast("array<double>")
    return lines_df.filter(size("fields") > 2).select(
        col("fields")[0].alias("term"), embedding.alias("embedding")
    )
