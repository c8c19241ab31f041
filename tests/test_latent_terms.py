"""Tests for the convergence check on term embeddings learned from the catalog."""

import numpy as np
import pytest

from playshelf.plans.features.jobs import term_embeddings
from tests.support import collect_sorted_tuples


def test_embedding_fit_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("playshelf.operators.embeddings.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        term_embeddings(spark, awkward_dir)
