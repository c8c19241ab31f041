"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve the columns of `documents`, including any extra ones. Null text is treated as
empty, and empty input produces empty output. From `deduplicate` onward, ids are unique: rows with
a null id are dropped, and for duplicate ids the row with the maximum text value is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playshelf.llm.decontamination import drop_contaminated
from playshelf.llm.near_duplicates import drop_near_duplicates
from playshelf.llm.packing import pack_documents
from playshelf.llm.personal_data import redact
from playshelf.llm.quality import select_documents
from playshelf.llm.queries import (
    CLEAN,
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    fit_quality_model,
)
from playshelf.llm.tables import read_table
from playshelf.llm.tokenizer_files import tokenizer_path
from playshelf.sources.scratch import resolve_store_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents more likely to be clean than junk or toxic. Keep all if there are no labels."""
    return select_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")), CLEAN
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    return redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position, for `assemble_sequences`."""
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each output is written as Parquet to `<store>/<stage>`, which must not exist yet, and read back.
    `store` defaults to a new directory under the session's shared checkpoint directory.
    """
    store_dir = resolve_store_dir(spark, store)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{store_dir}/{name}")
        docs = spark.read.parquet(f"{store_dir}/{name}")
    return docs
