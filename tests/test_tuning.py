"""Tests for driver memory usage when fitting large models."""

import tracemalloc

import numpy as np
import pyarrow as pa

from manchete.models import engagement
from manchete.operators import blocks
from manchete.operators.svd import truncated_svd


def test_broadcast_basis_is_never_fully_copied(spark, monkeypatch):
    num_cols, rng = 8000, np.random.default_rng(1)
    entries = {
        "r": np.arange(4 * num_cols) % 7919,
        "c": np.arange(4 * num_cols) % num_cols,
        "v": rng.random(4 * num_cols),
    }
    entries = spark.createDataFrame(pa.table(entries))
    block_bytes = 120 * num_cols * 8
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    tracemalloc.start()
    try:
        assert truncated_svd(entries, "r", "c", "v", 100, tolerance=0.1).rank == 100
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 9 * block_bytes
