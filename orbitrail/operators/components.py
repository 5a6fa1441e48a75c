"""Connected components of a graph of any size and diameter.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the large-star and
small-star operations alternate until each component is a star around its minimum node.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrail.operators.arrays import Columns, map_columns
from orbitrail.operators.joins import for_skewed_join
from orbitrail.schemas import BIGINT, struct_of
from orbitrail.sources.workspace import checkpointed

_EDGE = struct_of(high=BIGINT, low=BIGINT)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with ``component``, its component's minimum node."""
    high = F.greatest(src_col, dst_col).alias("high")
    low = F.least(src_col, dst_col).alias("low")
    stars = checkpointed(map_columns(edges.select(high, low), _contract_batches, _EDGE))
    while not _has_converged(stars):
        stars = checkpointed(_rewire_lower_neighbours(_rewire_higher_neighbours(stars)))
    members = stars.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    )
    return members.distinct()


def _contract_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Contract each batch of edges into stars with the same connectivity, as a map-side combine."""
    for edges in batches:
        nodes, endpoints = np.unique(
            np.stack((edges["high"], edges["low"])), return_inverse=True
        )
        root = merge_roots(np.arange(len(nodes)), endpoints)
        is_leaf = root != np.arange(len(nodes))
        yield {"high": nodes[is_leaf], "low": nodes[root[is_leaf]]}


def merge_roots(root: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge the trees linked by ``endpoints`` (one edge per column) and return the root of each node.

    Vectorized union-find: attach each edge's higher root to its lower root, then apply path compression.
    """
    root = root.copy()
    while (roots_differ := root[endpoints[0]] != root[endpoints[1]]).any():
        endpoints = root[endpoints[:, roots_differ]]
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return for_skewed_join(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")),
        "node",
    )


def _rewire_higher_neighbours(edges: DataFrame) -> DataFrame:
    """Attach the higher neighbours of every node to its minimum neighbour (large-star)."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _rewire_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Attach every node and its lower neighbours to the minimum among them (small-star)."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars, i.e. every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("has_lower", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_lower").alias("has_lower"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
