"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from playshelf.sources.folder import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(_get_temp_dir().name)
    return sc.getCheckpointDir()


def resolve_store_dir(spark: SparkSession, store: str | None) -> str:
    """Return `store` if given, otherwise a unique path under the checkpoint directory."""
    return store or f"{get_checkpoint_dir(spark)}/store-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and checkpoints that `df` reads, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _leaf_bytes(df.sparkSession, leaves.apply(i)) for i in range(leaves.size())
    )


def _leaf_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    # Spark's statistics for a checkpoint are pre-execution estimates, so measure its files.
    if leaf.nodeName() == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
        return Folder(spark, leaf.rdd().getCheckpointFile().get()).size_in_bytes()
    return int(leaf.stats().sizeInBytes())


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="playshelf-", ignore_cleanup_errors=True)
