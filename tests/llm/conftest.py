"""Shared fixtures for the training-data operator tests."""

import pyarrow.parquet as pq
import pytest

from playshelf import settings
from tests.support import LARGE_SCALE_SETTINGS, override_settings


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts keyed by `doc_id`."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def large_scale_plans(spark):
    """Force salted joins, key bitmaps and groups that span Arrow batches on small inputs."""
    small_batch_settings = {
        settings.Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 0): 7
    }
    with override_settings(
        spark, LARGE_SCALE_SETTINGS | {settings.TASK_EDGES: 60} | small_batch_settings
    ):
        yield
