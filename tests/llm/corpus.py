"""Helpers for building synthetic corpora, including edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LETTERS = "abcdefghijklmnopqrstuvwé"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "kept",
    "salt",
    "hot_key",
    "bitmap_word",
    "n_tokens",
    "count",
    "a.b",
)


def generate_words(seed: int, n: int) -> list[str]:
    """Return `n` random words that are very unlikely to be generated from another seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(3, 9))) for _ in range(n)]


def generate_text(seed: int, n: int) -> str:
    return " ".join(generate_words(seed, n))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus null columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def add_edge_case_rows(
    texts: dict[int, str | None],
) -> tuple[list[tuple], dict[int, str]]:
    """Add edge-case texts and null and duplicate ids; return the rows and the expected text per id."""
    texts = texts | {
        -(2**40): None,
        2**40: "",
        2**40 + 1: " \t\n\x0b\x0c\r",
        2**40 + 2: "zero\x00byte non\u00a0breaking ÉÀ 😀",
        2**40 + 3: generate_text(2**40, 30_000),
        2**40 + 4: "x" * 100_000,
        2**40 + 5: "the greater text",
    }
    invalid_id_rows = [
        (2**40 + 5, "the greater text"),
        (2**40 + 5, "a lesser text"),
        (None, "no id"),
    ]
    return [*texts.items(), *invalid_id_rows], {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}


def split_lowercase_words(text: str) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return text.encode().lower().split()
