"""Block nested loop join of all queries with all candidates, writing each side only once.

Both sides are packed into compressed rows: the queries for a shuffle, the candidates for a
checkpoint. Each task in their Cartesian product holds one query block in memory and streams one
stripe (partition) of candidates in bounded blocks. The number of stripes is fixed, so the output
size grows only with the number of queries.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from playshelf.functions.vector_kernels import BLOCK_ROWS, iter_blocks
from playshelf.operators.relational import ROW_NUMBER_BITS, ensure_parallelism
from playshelf.settings import BLOCK_ENTRIES
from playshelf.sources.scratch import materialize

N_STRIPES = 4
# Distribute queries as at least this many packed rows per block to keep block sizes balanced.
PACKS_PER_BLOCK = 64


def for_each_block(
    queries: DataFrame,
    candidates: DataFrame,
    n_queries: int,
    n_entries: int,
    kernel: Callable[[pa.Table, Iterator[pa.RecordBatch]], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Run `kernel` on each block of `queries` with each stripe of `candidates`.

    `n_entries` is the total entry count of the `n_queries` queries and their results. `queries`
    must be materialized so that a retried task assigns them to the same blocks.
    """
    spark = queries.sparkSession
    max_entries = BLOCK_ENTRIES.get(spark)
    concurrent_blocks = ceil(spark.sparkContext.defaultParallelism / N_STRIPES)
    n_blocks = concurrent_blocks * max(
        ceil(n_entries / max_entries / concurrent_blocks), 1
    )
    rows_per_pack = min(max(n_queries // (n_blocks * PACKS_PER_BLOCK), 1), BLOCK_ROWS)
    blocks = _with_first_row_flag(
        _pack_rows(queries, rows_per_pack).repartition(n_blocks), "asked", "opens_block"
    )
    stripes = materialize(
        _pack_rows(ensure_parallelism(candidates), BLOCK_ROWS)
    ).coalesce(N_STRIPES)
    stripes = _with_first_row_flag(stripes, "offered", "opens_stripe")
    # A stripe's first row joins to all of a block's queries, and a block's first row to all candidates.
    joined = stripes.join(
        blocks.hint("shuffle_replicate_nl"), col("opens_stripe") | col("opens_block")
    ).selectExpr("IF(opens_stripe, asked, NULL)", "IF(opens_block, offered, NULL)")

    def unpack(packed: pa.Scalar) -> pa.RecordBatch:
        return pa.ipc.open_stream(packed.as_py()).read_next_batch()

    def rebatch_candidates(
        candidate_packs: Iterator[pa.Scalar],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in map(unpack, candidate_packs):
            if size >= max_entries:
                block = pa.concat_batches(buffer)
                buffer = []
                size = 0
                yield block
            buffer.append(batch)
            size += batch.num_rows + len(batch["terms"].flatten())
        yield pa.concat_batches(buffer)

    def iter_candidates(
        rows: Iterator[tuple[pa.Scalar, pa.Scalar]],
    ) -> Iterator[pa.Scalar]:
        for query_pack, candidate_pack in rows:
            if query_pack.is_valid:
                raise RuntimeError(
                    "the queries of a block must arrive before its candidates"
                )
            yield candidate_pack

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        block = []
        buffered_candidates = []
        for query_pack, candidate_pack in rows:
            if candidate_pack.is_valid:
                buffered_candidates.append(candidate_pack)
            if not query_pack.is_valid:
                break
            block.append(unpack(query_pack))
        if block:
            block = pa.Table.from_batches(block).combine_chunks()
            yield from kernel(
                block,
                rebatch_candidates(chain(buffered_candidates, iter_candidates(rows))),
            ).to_batches()

    return joined.mapInArrow(process_partition, schema)


def _pack_rows(df: DataFrame, size: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block in iter_blocks(batches, size):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(pack, "packed binary")


def _with_first_row_flag(
    packed: DataFrame, output_col: str, flag_col: str
) -> DataFrame:
    """Select the packed rows as `output_col` and mark each partition's first row in `flag_col`."""
    is_first = monotonically_increasing_id() % (1 << ROW_NUMBER_BITS) == 0
    return packed.select(col("packed").alias(output_col), is_first.alias(flag_col))
