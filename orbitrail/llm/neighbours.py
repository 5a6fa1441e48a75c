"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

Follows Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree hashes every vector to a long string of hyperplane
bits and is stored as a sorted array of those hashes, so a subtree is a contiguous range. A query descends each tree
to its longest matching prefix, then ascends all trees in lockstep until it has enough candidates.

Each array is partitioned by its leading bits into segments, which are distributed across tasks. A query is routed
only to the segments under its stop node. Queries that stop near the root would fan out to many segments, so for
those the forest is instead partitioned by row into shards that contain all trees. This avoids shuffling each vector
once per tree.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orbitrail.llm.tiles import (
    JoinSide,
    cogroup_in_tiles,
    group_indices_by_value,
    slice_rows,
)
from orbitrail.llm.vectors import (
    TILE_COMPONENTS,
    VectorTable,
    as_lists,
    as_matrix,
    split_into_blocks,
    select_valid_vectors,
)
from orbitrail.operators.arrays import Columns
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.schemas import BIGINT, DOUBLE, INT, struct_of
from orbitrail.sources.parquet import empty_dataframe
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# Each hash has an extra leading 1 bit, so every prefix is an integer that uniquely identifies a node.
HASH_BITS = 62

# The first hyperplanes of a tree split the sample at the median. The rest pass through sampled vectors, so they
# split dense clusters.
BISECTING_PLANES = 24

SEGMENT_ROWS = 2048
HASHES_PER_TILE = 1 << 20

# A search counts as wide if its queries stop at a level with at most roughly this many nodes.
WIDE_NODES = 256

_LEVELS_SCHEMA = struct_of(query_id=BIGINT, depth=INT, rows=BIGINT)
_CANDIDATES_SCHEMA = struct_of(query_id=BIGINT, id=BIGINT, distance=DOUBLE)


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    *,
    trees: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_size: int = 4096,
    recall_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, id and exact ``distance``.

    Both inputs need an id and a vector column; other columns are ignored. A query never matches a row with its own
    id. Ties are broken by lowest id, and if there are at most ``k`` candidates, all are returned. Rows rejected by
    :func:`select_valid_vectors` are excluded, duplicate rows count once, and empty input returns no rows.

    Hyperplanes are fitted on at most ``sample_size`` rows. The candidate count per query is calibrated against a
    brute-force search: it is the minimum at which ``recall_queries`` sampled queries reach ``target_recall``.
    More ``trees`` need fewer candidates, but in a narrow search each tree shuffles another copy of the vectors.
    """
    vectors = select_valid_vectors(rows, id_col, vector_col)
    query_vectors = select_valid_vectors(queries, id_col, vector_col, vectors.dimension)
    if vectors.count and query_vectors.count:
        forest = LSHForest(vectors, trees, sample_size, k)
        query_vectors = query_vectors._replace(rows=forest.hashed(query_vectors.rows))
        levels = checkpointed(forest.descend(query_vectors))
        ground_truth = forest.brute_force(query_vectors.sample(recall_queries))
        # This lower bound ensures that at least one tree yields k rows other than the query itself.
        candidate_count = _estimate_required_candidates(
            levels, ground_truth, target_recall, least=trees * (k + 1)
        )
        candidates = forest.search(
            query_vectors, _find_stop_depths(levels, candidate_count), candidate_count
        )
    else:
        candidates = empty_dataframe(rows.sparkSession, _CANDIDATES_SCHEMA)
    deduped = candidates.groupBy("query_id", "id").agg(
        F.min("distance").alias("distance")
    )
    return _select_top_k(deduped, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "distance"
    )


class LSHForest:
    """LSH forest index over a vector table for ``k``-nearest-neighbour search."""

    def __init__(self, vectors: VectorTable, trees: int, sample_size: int, k: int):
        self._k = k
        self._trees = trees
        self._count = vectors.count
        self._entry_count = vectors.count * trees
        self._tile_vectors = max(1, TILE_COMPONENTS // vectors.dimension)
        self._segment_bits = (vectors.count // SEGMENT_ROWS).bit_length()
        self._planes = _sample_hyperplanes(
            as_matrix(vectors.sample(sample_size)["vector"]), trees
        )

        # Ties are broken by lowest id, so only the first k + 1 copies of a vector can appear in any result.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
        )
        ranked = vectors.rows.withColumn("copy_no", duplicate_rank)
        self._rows = self.hashed(
            ranked.where(F.col("copy_no") <= k + 1).drop("copy_no")
        )

        segments = (
            self._entries(self._rows)
            .groupBy("tree", "segment")
            .agg(F.count("*").alias("rows"))
        )
        ancestors = F.array(
            *(F.shiftright("segment", shift) for shift in range(self._segment_bits + 1))
        )
        self._segments_by_node = checkpointed(segments).withColumn(
            "node", F.explode(ancestors)
        )

    def hashed(self, rows: DataFrame) -> DataFrame:
        """Add a ``hashes`` column with one hash per tree, checkpointed to avoid recomputation."""
        planes = self._planes

        def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "hashes",
                    as_lists(_hash_vectors(as_matrix(batch["vector"]), planes)),
                )

        schema = StructType([*rows.schema, *struct_of(hashes=ArrayType(BIGINT))])
        return checkpointed(rows.mapInArrow(add_hashes, schema))

    def descend(self, queries: VectorTable) -> DataFrame:
        """Return each ``depth`` where rows diverge from a query's path, with the count of rows that match ``deeper``.

        Counts are summed over all trees. Node sizes are known down to the segment level; below it, the query is
        located by binary search in the sorted hash array.
        """
        paths = self._entries(queries.rows.select("id", "hashes"))
        members = self._entries(self._rows.select("id", "hashes"))
        levels = cogroup_in_tiles(
            JoinSide(
                members, "id", slice_rows(members, self._entry_count, HASHES_PER_TILE)
            ),
            JoinSide(paths, "id", HASHES_PER_TILE),
            ["tree", "segment"],
            partial(_descend_segment, first_depth=self._segment_bits),
            _LEVELS_SCHEMA,
        )
        if self._segment_bits:
            sizes = self._segments_by_node.groupBy("tree", "node").agg(
                F.sum("rows").alias("rows")
            )
            siblings = F.array(
                *(
                    _hash_prefix(F.lit(depth + 1)).bitwiseXOR(1)
                    for depth in range(self._segment_bits)
                )
            )
            probes = paths.select(
                F.col("id").alias("query_id"),
                "tree",
                F.posexplode(siblings).alias("depth", "node"),
            )
            levels = levels.union(
                probes.join(broadcast_if_small(sizes), ["tree", "node"]).select(
                    _LEVELS_SCHEMA.names
                )
            )
        depth_window = Window.partitionBy("query_id").orderBy(F.desc("depth"))
        levels = levels.groupBy("query_id", "depth").agg(F.sum("rows").alias("rows"))
        return levels.select(
            "query_id",
            "depth",
            (F.sum("rows").over(depth_window) - F.col("rows")).alias("deeper"),
        )

    def search(
        self, queries: VectorTable, stop_depths: DataFrame, candidate_count: int
    ) -> DataFrame:
        """Return each tile's nearest rows among those that share a query's first ``depth`` bits in any tree.

        ``candidate_count`` is the approximate number of such rows per query. It only selects the partitioning
        strategy and does not affect results.
        """
        query_rows = queries.rows.join(stop_depths, "id")
        shard_count = math.ceil(
            self._count / slice_rows(self._rows, self._count // 2, self._tile_vectors)
        )
        shard_shuffle_rows = (
            self._count * math.ceil(queries.count / self._tile_vectors)
            + queries.count * shard_count
        )
        segment_shuffle_rows = self._entry_count + queries.count * (
            self._trees + candidate_count / SEGMENT_ROWS
        )
        if (
            candidate_count * WIDE_NODES >= self._entry_count
            and shard_shuffle_rows < segment_shuffle_rows
        ):
            return self._search_shards(query_rows, shard_count)
        return self._search_segments(query_rows)

    def _search_shards(self, query_rows: DataFrame, shard_count: int) -> DataFrame:
        members = self._rows.withColumn(
            "shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shard_count))
        )
        probes = query_rows.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast(BIGINT), F.lit(shard_count - 1))),
        )
        return cogroup_in_tiles(
            # Leave headroom so that minor skew from hash partitioning does not split a shard.
            JoinSide(members, "id", 2 * self._tile_vectors),
            JoinSide(probes, "id", self._tile_vectors),
            ["shard"],
            partial(_search_trees, k=self._k),
            _CANDIDATES_SCHEMA,
        )

    def _search_segments(self, query_rows: DataFrame) -> DataFrame:
        def to_single_tree(entries: DataFrame) -> DataFrame:
            return entries.withColumn("hashes", F.array("hash")).drop("hash", "node")

        paths = self._entries(query_rows).drop("segment")
        paths = paths.withColumn(
            "node", _hash_prefix(F.least("depth", F.lit(self._segment_bits)))
        )
        segments = broadcast_if_small(self._segments_by_node.drop("rows"))
        members = self._entries(self._rows)
        return cogroup_in_tiles(
            JoinSide(
                to_single_tree(members),
                "id",
                slice_rows(members, self._entry_count, self._tile_vectors),
            ),
            JoinSide(
                to_single_tree(paths.join(segments, ["tree", "node"])),
                "id",
                self._tile_vectors,
            ),
            ["tree", "segment"],
            partial(_search_trees, k=self._k),
            _CANDIDATES_SCHEMA,
        )

    def brute_force(self, queries: pa.Table) -> DataFrame:
        """Return exact neighbours for a small set of hashed queries, with their longest common prefix as ``depth``."""
        k, query_ids = self._k, queries["id"].to_numpy()
        points = as_matrix(queries["vector"])
        paths = as_matrix(queries["hashes"], np.int64)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest_rows = None
            for batch in batches:
                rows = (
                    batch
                    if nearest_rows is None
                    else pa.concat_batches([nearest_rows, batch])
                )
                ids = rows["id"].to_numpy()
                query, row, distance = _exact_knn(
                    query_ids, points, ids, as_matrix(rows["vector"]), k
                )
                nearest_rows = rows.take(np.unique(row))
            if nearest_rows is not None:
                min_xor = (paths[query] ^ as_matrix(rows["hashes"], np.int64)[row]).min(
                    axis=1
                )
                depth = pa.array(
                    [HASH_BITS - bits.bit_length() for bits in min_xor.tolist()],
                    pa.int32(),
                )
                yield pa.record_batch(
                    [query_ids[query], ids[row], distance, depth],
                    [*_CANDIDATES_SCHEMA.names, "depth"],
                )

        return _select_top_k(
            self._rows.mapInArrow(
                scan, StructType([*_CANDIDATES_SCHEMA, *struct_of(depth=INT)])
            ),
            k,
        )

    def _entries(self, rows: DataFrame) -> DataFrame:
        entries = rows.select("*", F.posexplode("hashes").alias("tree", "hash")).drop(
            "hashes"
        )
        return entries.withColumn("segment", _hash_prefix(F.lit(self._segment_bits)))


def _find_stop_depths(levels: DataFrame, candidate_count: int) -> DataFrame:
    """Find each query's stop ``depth`` by ascending all trees in lockstep until it has enough candidates."""
    visited_levels = levels.where(F.col("deeper") < candidate_count)
    return visited_levels.groupBy(F.col("query_id").alias("id")).agg(
        F.min("depth").alias("depth")
    )


def _estimate_required_candidates(
    levels: DataFrame, ground_truth: DataFrame, target_recall: float, least: int
) -> int:
    """Estimate the candidates per query needed to reach ``target_recall``, with ``least`` as a lower bound."""
    ranks = np.sort(
        levels.join(F.broadcast(ground_truth), ["query_id", "depth"])
        .select("deeper")
        .toArrow()["deeper"]
    )
    if not len(ranks):
        return least
    required = max(least, int(ranks[math.ceil(target_recall * len(ranks)) - 1]) + 1)
    log.info(
        "%d candidates a query find %d of %d sampled neighbours",
        required,
        (ranks < required).sum(),
        len(ranks),
    )
    return required


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _hash_prefix(depth: Column) -> Column:
    return F.call_function("shiftright", F.col("hash"), HASH_BITS - depth)


def _sample_hyperplanes(
    sample: np.ndarray, trees: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate random hyperplanes as one ``(normals, offsets)`` pair per tree."""
    rng = np.random.default_rng(0)
    planes = []
    for _ in range(trees):
        normals = rng.standard_normal((sample.shape[1], HASH_BITS))
        # Orthogonal hyperplanes make the hash bits less redundant.
        basis = np.linalg.qr(normals).Q
        normals[:, : basis.shape[1]] = basis
        projections = sample @ normals
        offsets = projections[
            rng.integers(len(sample), size=HASH_BITS), np.arange(HASH_BITS)
        ]
        offsets[:BISECTING_PLANES] = np.median(
            projections[:, :BISECTING_PLANES], axis=0
        )
        # Add an epsilon so that rounding error cannot separate identical vectors that lie on a hyperplane.
        planes.append((normals, offsets + 1e-9 * np.median(np.abs(projections))))
    return planes


def _hash_vectors(
    vectors: np.ndarray, planes: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    bit_values = 1 << np.arange(HASH_BITS)[::-1]
    return (
        np.stack(
            [(vectors @ normals > offsets) @ bit_values for normals, offsets in planes],
            1,
        )
        | 1 << HASH_BITS
    )


def _subtree_ranges(
    hashes: np.ndarray, nodes: np.ndarray | int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices in sorted ``hashes`` of the subtree under each node at ``depth``."""
    suffix_bits = HASH_BITS - depth
    min_hash = nodes << suffix_bits
    return np.searchsorted(hashes, min_hash), np.searchsorted(
        hashes, min_hash | (1 << suffix_bits) - 1, side="right"
    )


def _descend_segment(
    members: pa.Table, paths: pa.Table, first_depth: int
) -> Iterator[Columns]:
    """Descend each query path to its longest matching prefix, counting the rows that diverge at each depth."""
    sorted_hashes = np.sort(members["hash"].to_numpy())
    ids = paths["id"].to_numpy()
    hashes = paths["hash"].to_numpy()
    node_sizes = np.full(len(ids), len(sorted_hashes))
    levels = []
    for depth in range(first_depth, HASH_BITS):
        start, end = _subtree_ranges(
            sorted_hashes, hashes >> HASH_BITS - depth - 1, depth + 1
        )
        child_sizes = end - start
        levels.append(
            np.stack((ids, np.full(len(ids), depth), node_sizes - child_sizes))[
                :, node_sizes > child_sizes
            ]
        )
        ids = ids[child_sizes > 0]
        hashes = hashes[child_sizes > 0]
        node_sizes = child_sizes[child_sizes > 0]
    levels.append(np.stack((ids, np.full(len(ids), HASH_BITS), node_sizes)))
    yield dict(zip(_LEVELS_SCHEMA.names, np.concatenate(levels, axis=1)))


def _search_trees(members: pa.Table, queries: pa.Table, k: int) -> Iterator[Columns]:
    """Find the ``k`` nearest members under each query's stop nodes, across all trees in a tile."""
    ids = members["id"].to_numpy()
    vectors = as_matrix(members["vector"])
    query_ids = queries["id"].to_numpy()
    points = as_matrix(queries["vector"])
    stop_nodes = (
        as_matrix(queries["hashes"], np.int64)
        >> HASH_BITS - queries["depth"].to_numpy()[:, None]
    )
    query = np.empty(0, np.intp)
    row = np.empty(0, np.intp)
    distance = np.empty(0)
    for hashes, nodes in zip(as_matrix(members["hashes"], np.int64).T, stop_nodes.T):
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        results = [(query, row, distance)]
        for node, group in group_indices_by_value(nodes).items():
            subtree = order[
                slice(*_subtree_ranges(sorted_hashes, node, node.bit_length() - 1))
            ]
            if len(subtree):
                query, row, distance = _exact_knn(
                    query_ids[group], points[group], ids[subtree], vectors[subtree], k
                )
                results.append((group[query], subtree[row], distance))
        query, row, distance = map(np.concatenate, zip(*results))
        _, unique_indices = np.unique(query * len(ids) + row, return_index=True)
        top_k = unique_indices[
            _top_k_indices(
                query[unique_indices],
                distance[unique_indices],
                ids[row[unique_indices]],
                k,
            )
        ]
        query = query[top_k]
        row = row[top_k]
        distance = distance[top_k]
    yield {"query_id": query_ids[query], "id": ids[row], "distance": distance}


def _top_k_indices(
    query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, ordered by distance then id. ``query`` must be sorted."""
    order = np.lexsort((ids, distance, query))
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def _exact_knn(
    query_ids: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``k`` nearest vectors to each point as arrays of point indices, vector indices and distances.

    A matrix product prefilters all pairs. It loses precision, so distances for the remaining pairs are recomputed
    exactly.
    """
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(ids) - 1)
    results = []
    for block in split_into_blocks(np.arange(len(points)), len(ids)):
        approx_scores = squared_norms - 2 * points[block] @ vectors.T
        tolerance = 1e-11 * (squared_norms.max() + (points[block] ** 2).sum(axis=1))
        is_pruned = (
            approx_scores
            > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
        query, row = np.nonzero(~is_pruned & (query_ids[block, None] != ids))
        query, distance = block[query], np.empty(len(row))
        for pairs in split_into_blocks(np.arange(len(row)), vectors.shape[1]):
            distance[pairs] = np.linalg.norm(
                points[query[pairs]] - vectors[row[pairs]], axis=1
            )
        top_k = _top_k_indices(query, distance, ids[row], k)
        results.append((query[top_k], row[top_k], distance[top_k]))
    return tuple(np.concatenate(parts) for parts in zip(*results))
