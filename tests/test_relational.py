"""Tests for relational operators that must stay parallel under data skew, and for execution helpers."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from playshelf import settings
from playshelf.concurrency import run_concurrently
from playshelf.operators.relational import (
    get_latest_per_key,
    lookup_join,
    prefilter_by_keys,
    number_rows,
    with_running_total,
)
from playshelf.sources.scratch import get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    override_settings,
    physical_plan,
    collect_sorted_tuples,
)

SALTING_SETTINGS = {settings.SMALL_INPUT_BYTES: 0, settings.HOT_KEY_ROWS: 100}


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which a third have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(6000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    with override_settings(spark, SALTING_SETTINGS):
        salted = lookup_join(skewed, lookup, ["key"], how, spread_by="id")
    assert "salt" in physical_plan(salted)
    assert_same_rows(salted.toArrow(), skewed.join(lookup, "key", how).toArrow())


def test_salting_distributes_hot_key_across_partitions(spark, skewed, lookup):
    min_partition_size = settings.Setting(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", 0
    )
    with override_settings(spark, SALTING_SETTINGS | {min_partition_size: 1}):
        joined = lookup_join(
            skewed, lookup.hint("merge"), ["key"], "left", spread_by="id"
        )
        counts_by_partition = (
            joined.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        )
    assert max(hot_key_count for _, hot_key_count in counts_by_partition) < 2000


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, lookup):
    auto_broadcast_threshold = settings.Setting(
        "spark.sql.autoBroadcastJoinThreshold", 0
    )
    for limit, operator in ((3000, "BroadcastHashJoin"), (2999, "SortMergeJoin")):
        with override_settings(
            spark, {settings.BROADCAST_ROWS: limit, auto_broadcast_threshold: -1}
        ):
            joined = lookup_join(
                skewed, lookup, ["key"], "left", spread_by="id", lookup_size=3000
            )
            assert operator in physical_plan(joined)


@pytest.mark.parametrize("bits, most_strays", [(1, 5700), (2**12, 600), (2**26, 2)])
def test_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, bits, most_strays
):
    df = spark.range(-3000, 3000)
    target_ids = range(-3000, 3000, 20)
    with override_settings(
        spark, {settings.SMALL_INPUT_BYTES: 0, settings.KEY_FILTER_BITS: bits}
    ):
        filtered = prefilter_by_keys(
            df, spark.range(target_ids.start, target_ids.stop, target_ids.step), "id"
        )
    assert "Exchange" not in physical_plan(filtered).partition("Range")[0]
    ids = [row.id for row in filtered.collect()]
    assert (
        set(target_ids) <= set(ids)
        and len(set(ids)) == len(ids) <= len(target_ids) + most_strays
    )


def test_running_total_accumulates_across_partitions_within_group(spark):
    df = spark.range(3000).selectExpr("id", "id >= 100 AS is_large", "id % 7 AS value")
    min_partition_size = settings.Setting(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", 0
    )
    with override_settings(spark, {min_partition_size: 1}):
        result = with_running_total(df.repartition(5), "is_large", "id", "value")
    group_cumsums = [
        np.cumsum(np.arange(*bounds) % 7) for bounds in ((0, 100), (100, 3000))
    ]
    expected = [
        (running_total, cumsum[-1])
        for cumsum in group_cumsums
        for running_total in cumsum
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(result, "id", "up_to", "in_all")
    ] == expected


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    latest = get_latest_per_key(skewed, ["key"], ["id"], n_rows=count("*"))
    assert collect_sorted_tuples(latest.filter("n_rows > 1"), "key", "id") == [
        (None, 5999),
        (0, 5997),
    ]
    assert "partial_max_by" in physical_plan(latest).partition("Exchange")[2]


def test_row_numbers_are_contiguous_across_uneven_partitions(spark):
    df = spark.range(1000, numPartitions=10).filter(
        "id not between 100 and 349 and id % 7 <> 0"
    )
    numbered = number_rows(df, "pos")
    expected = [(pos, row.id) for pos, row in enumerate(df.collect(), 1)]
    assert collect_sorted_tuples(numbered.rows, "pos", "id") == expected
    assert (numbered.total, numbered.rows.rdd.getNumPartitions()) == (len(expected), 10)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
