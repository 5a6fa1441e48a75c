"""Fixtures that exercise large-table code paths with small inputs."""

import pytest

from orbitrail.llm import (
    line_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
    texts,
    tiles,
    url_filter,
)
from orbitrail.operators import joins


@pytest.fixture
def as_if_large(monkeypatch):
    """Disable broadcasts and lower size thresholds so that every key, index, range and pool is split."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(texts, "SLICE_BYTES", 1000)
    monkeypatch.setattr(tiles, "LEAST_SLICE_ROWS", 8)
    monkeypatch.setattr(simhash, "MOST_SLICE_ROWS", 16)
    monkeypatch.setattr(neighbours, "SEGMENT_ROWS", 64)
    monkeypatch.setattr(neighbours, "WIDE_NODES", 0)
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", -1)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    monkeypatch.setattr(line_dedup, "TILE_PROBES", 50)
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", -1)
    monkeypatch.setattr(mixing, "RANGE_DOCS", 4)
    monkeypatch.setattr(packing, "POOL_PIECES", 100)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
