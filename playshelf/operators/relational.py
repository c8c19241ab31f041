"""Relational operators that stay parallel under heavy key skew."""

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from playshelf.functions.columns import constant_array, unique_column_name
from playshelf.settings import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    KEY_FILTER_BITS,
    SMALL_INPUT_BYTES,
)
from playshelf.sources.scratch import estimate_input_bytes, materialize

# Keys outside the hottest 1,000 each hold under 0.1% of the rows and are joined unsalted.
MAX_HOT_KEYS = 1000
# Maximum salt values per key, which also caps the replication of its lookup rows.
MAX_SALTS = 10_000
# Hot-key detection samples about this many rows for each task that a key needs.
SAMPLED_ROWS_PER_TASK = 50
# Key sets up to this size become an IN filter, which enables file skipping on clustered scans.
MAX_FILTER_KEYS = 200
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
ROW_NUMBER_BITS = 33


class NumberedRows(NamedTuple):
    """Rows numbered consecutively from 1 to `total`."""

    rows: DataFrame
    total: int


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the result by key acts as an outer join, with partial aggregation before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order`, plus any per-key `aggregates`.

    Partial aggregation shuffles only one row per key and input partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(value_cols), struct(*order)).alias("winner")
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "winner.*", *aggregates)
    )


def fits_broadcast(spark: SparkSession, n_rows: int | None) -> bool:
    """Return whether a narrow lookup table is known to be small enough to broadcast."""
    return n_rows is not None and n_rows <= BROADCAST_ROWS.get(spark)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` to rows whose `key` may be in `keys_df`, without shuffling `df`.

    Keys are hashed into a fixed-size bitmap, which is safe to broadcast at any cardinality. As
    with a Bloom filter, false positives are possible, so an exact join must still follow.
    """
    return df if _is_small(df) else _probe_bitmap(df, keys_df, key, "semi")


def sparse_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a wide `df` to a `lookup` that is unique on `key` and covers few of its keys.

    `df` is scanned twice so that rows excluded by the key bitmap can skip the shuffle.
    """
    joined = lookup_join(
        prefilter_by_keys(df, lookup, key), lookup, [key], "left", spread_by=key
    )
    if _is_small(df):
        return joined
    return union_by_name(joined, _probe_bitmap(df, lookup, key, "anti"))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    lookup_size: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` that has few rows per key.

    The lookup is broadcast if `lookup_size`, a known upper bound on its row count, is small.
    Otherwise `df` is sampled for hot keys, as AQE cannot split a skewed join whose other side is
    an aggregate. Hot keys are salted, and their lookup rows are replicated for each salt value.
    The salt is a hash of the `spread_by` column and the source partition id, so it also spreads
    identical rows and is stable across task retries.
    """
    if fits_broadcast(df.sparkSession, lookup_size):
        return df.join(broadcast(lookup), list(keys), how)
    key_hash = xxhash64(*keys)
    hot_keys = _detect_hot_keys(df, key_hash)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)

    existing_cols = [*df.columns, *lookup.columns]
    hash_col, tasks_col, salt_col = (
        unique_column_name(name, existing_cols) for name in (*hot_keys.columns, "salt")
    )
    hot_keys, n_tasks = broadcast(hot_keys.toDF(hash_col, tasks_col)), coalesce(
        tasks_col, lit(1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key_hash == col(hash_col), "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, tasks_col)

    salted = add_salt(df, pmod(xxhash64(spread_by, spark_partition_id()), n_tasks))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_tasks - 1)))
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


class KeySet:
    """The distinct values of a key column, counted so that small sets can be broadcast."""

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._values = materialize(df.select(key).distinct())
        self.size = self._values.count()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. The first column of `df` should be its row id."""
        if self.size <= MAX_FILTER_KEYS and fits_broadcast(df.sparkSession, self.size):
            return df.filter(col(self._key).isin(self._listed))
        if not fits_broadcast(df.sparkSession, self.size):
            df = prefilter_by_keys(df, self._values, self._key)
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._join(df, "anti")

    @cached_property
    def _listed(self) -> list:
        return [value for (value,) in self._values.collect()]

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys, row_id = [self._key], df.columns[0]
        return lookup_join(
            df, self._values, keys, how, spread_by=row_id, lookup_size=self.size
        )


def number_rows(df: DataFrame, output_col: str) -> NumberedRows:
    """Number rows consecutively from 1 in their current order, such as that set by `orderBy`.

    Each partition numbers its own rows, and only the partition sizes are collected. The rows
    are materialized so that a recomputed task cannot change the numbering.
    """
    materialized = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, ROW_NUMBER_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset = constant_array(offsets, "bigint")[partition_id]
    numbered = materialized.withColumn(
        output_col, offset + col(output_col) % (1 << ROW_NUMBER_BITS) + 1
    )
    return NumberedRows(numbered, offsets[-1])


def with_running_total(df: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """Add each group's running total of `value` by `order` (`up_to`) and overall total (`in_all`).

    `order` must be unique within a group. Range partitioning splits each group, each partition
    sums its own rows, and only the partition subtotals are combined in a single task.
    """
    partitioned = materialize(
        df.orderBy(group, order).withColumn("part", spark_partition_id())
    )
    group_window = Window.partitionBy(group)
    offsets = (
        partitioned.groupBy(group, "part")
        .agg(F.sum(value).alias("in_part"))
        .select(
            group,
            "part",
            (
                F.sum("in_part").over(group_window.orderBy("part")) - col("in_part")
            ).alias("up_to"),
            F.sum("in_part").over(group_window).alias("in_all"),
        )
    )
    running_total = col("up_to") + F.sum(value).over(
        Window.partitionBy(group, "part").orderBy(order)
    )
    return (
        partitioned.join(offsets, [group, "part"])
        .withColumn("up_to", running_total)
        .drop("part")
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, with an explicit count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint with too few partitions before expensive per-row work.

    Inputs with at least half as many partitions as there are cores are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def _is_small(df: DataFrame) -> bool:
    return estimate_input_bytes(df) < SMALL_INPUT_BYTES.get(df.sparkSession)


def _probe_bitmap(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    position = pmod(xxhash64(key), KEY_FILTER_BITS.get(df.sparkSession))
    word = shiftright(position, 6)
    bit = call_function("shiftleft", lit(1).cast("bigint"), (position % 64).cast("int"))
    bitmap = keys_df.groupBy(word.alias("bitmap_word")).agg(
        bit_or(bit).alias("bitmap_bits")
    )
    is_set = (word == bitmap["bitmap_word"]) & (
        bit.bitwiseAND(bitmap["bitmap_bits"]) != 0
    )
    return df.join(broadcast(bitmap), is_set, how)


def _detect_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hottest key hashes (`hot_key`) and the `n_tasks` each needs, or None if no skew."""
    if _is_small(df):
        return None
    spark = df.sparkSession
    rows_per_task = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    n_tasks = least(ceil(count("*") / fraction / rows_per_task), lit(MAX_SALTS))
    sample = df.select(key_hash.alias("hot_key")).sample(fraction, seed=0)
    task_counts = sample.groupBy("hot_key").agg(n_tasks.alias("n_tasks"))
    # Collect to the driver so that both sides of the join are guaranteed to use the same salts.
    hot_keys = (
        task_counts.filter("n_tasks > 1")
        .orderBy(desc("n_tasks"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
