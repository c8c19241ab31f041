"""Queries that run each operator with production parameters on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from playshelf.llm.chat import format_conversations
from playshelf.llm.decontamination import find_contamination
from playshelf.llm.language_model import score_documents
from playshelf.llm.near_duplicates import near_duplicate_groups
from playshelf.llm.packing import pack_documents
from playshelf.llm.personal_data import PII_TYPES, with_personal_data
from playshelf.llm.quality import OrdinalModel, fit_ordinal_model, grade_documents
from playshelf.llm.repeated_passages import remove_repeated_passages
from playshelf.llm.tables import read_table
from playshelf.llm.token_counts import with_token_counts
from playshelf.llm.tokenizer_files import tokenizer_path
from playshelf.llm.vector_search import build_index, search

TOXIC, JUNK, CLEAN = GRADES = range(3)
QUERY_EVERY, N_NEIGHBORS = 50, 5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit an ordinal model with the grades toxic < junk < clean.

    A label with a null flag is used only if its other flag marks the document as toxic or junk.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    return fit_ordinal_model(
        docs, labels.select("doc_id", grade.alias("grade")), len(GRADES)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return grade_documents(docs.select("doc_id", "text"), model, CLEAN).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbors of each with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return search(build_index(vectors), queries, N_NEIGHBORS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plain PII counts and digest, and all spans, obfuscated or not."""
    spans = col("personal_data")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, path, END_ID, SEQUENCE_TOKENS, keep_ids=False)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask selecting assistant content."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on about 80% of them."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_documents(read_table(spark, data_dir, "documents"), held_out).scores
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
