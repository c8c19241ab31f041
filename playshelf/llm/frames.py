"""DataFrame helpers shared by the operators, including common null and duplicate handling."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.functions.columns import quote_identifier
from playshelf.llm.arrays import (
    SLICE_BYTES,
    to_ragged_bytes,
    iter_slices,
    to_contiguous_array,
)
from playshelf.operators.relational import KeySet, sparse_join, repartition_for_compute
from playshelf.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return exactly one row per id, as required by all operators that report by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `order_by` value is
    kept. Only the ids are shuffled to detect duplicates, and then only the duplicated rows.
    """
    non_null = df.where(col(key).isNotNull())
    duplicate_keys = KeySet(non_null.groupBy(key).count().where("count > 1"), key)
    if not duplicate_keys.size:
        return non_null
    row = struct(*map(quote_identifier, df.columns))
    max_row = max_by(row, struct(order_by, to_json(row))).alias("winner")
    deduplicated = (
        duplicate_keys.matching(non_null).groupBy(key).agg(max_row).select("winner.*")
    )
    return deduplicated.unionByName(duplicate_keys.others(non_null))


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with one row per id and no nulls."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return deduplicate_by_id(docs.select(doc_id, text_or_empty().alias("text")))


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop the ids in `excluded`, preserving all columns."""
    packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("document"))
    excluded_ids = settle(
        excluded.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    )
    flagged = sparse_join(
        packed, excluded_ids.withColumn("unwanted", lit(True)), "doc_id"
    )
    return flagged.where("unwanted IS NULL").select("document.*")


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint and let Spark clean up its upstream shuffle files.

    Otherwise, shuffle files from every step of a job accumulate and fill the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a kernel that yields sequences of columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)
        release_memory()

    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(run_kernel, schema)


def with_text_fields(
    df: DataFrame,
    make_kernel: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing any with the same name. Only `text` is sent to Python.

    Each task creates one kernel and calls it with about `slice_bytes` of complete texts at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf(schema)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            chunks = iter_slices(to_ragged_bytes(texts).offsets, slice_bytes)
            results = [
                _to_record_batch(kernel(texts[chunk]), arrow_schema) for chunk in chunks
            ]
            yield pa.concat_batches(results).to_struct_array()
        del kernel
        release_memory()

    _set_default_batch_limit(df.sparkSession)
    passthrough_cols = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in arrow_schema.names
    ]
    # Wrap the UDF in a generator so it is evaluated only once, even if a filter reads its fields.
    return df.select(*passthrough_cols, inline(array(compute_fields(text_or_empty()))))


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `kernel` on batches of complete groups, sorted by the integer `key`.

    Unlike `applyInArrow`, this handles many small groups per call. Callers must bound group sizes.
    """
    grouped = repartition_for_compute(df, key).sortWithinPartitions(key)
    return map_batches(
        grouped, partial(_apply_to_complete_groups, key=key, kernel=kernel), schema
    )


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS, since an idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as copies of each batch live off-heap."""
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow(column: np.ndarray | pa.Array | list, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(column, pa.Array | pa.ChunkedArray)
        return (
            to_contiguous_array(column).cast(field.type)
            if is_arrow
            else pa.array(column, field.type)
        )

    return pa.record_batch(list(map(to_arrow, columns, schema)), schema=schema)


def _apply_to_complete_groups(
    batches: Iterator[pa.RecordBatch],
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterable],
) -> Iterator[Columns]:
    buffered = []
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * SLICE_BYTES // batch.nbytes)
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            keys = np.asarray(chunk[key])
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[-1][key][-1].as_py() != keys[0]
            ):
                yield from kernel(
                    pa.concat_batches([*buffered, chunk[:last_group_start]])
                )
                buffered = []
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield from kernel(pa.concat_batches(buffered))
