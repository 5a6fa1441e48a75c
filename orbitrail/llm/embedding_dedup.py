"""Near-duplicate detection for embeddings using an inverted multi-index.

Follows Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector has its own codebook, and
a pair of codewords identifies a cell in their product grid. Each vector is assigned to its nearest cell and probes
as many of the next nearest as the target recall requires. Candidate pairs are verified by exact cosine similarity.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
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
from orbitrail.operators.components import connected_components, merge_roots
from orbitrail.schemas import BIGINT, INT, struct_of
from orbitrail.sources.parquet import empty_dataframe
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# Codebooks grow with the table, so that a cell holds about this many vectors.
VECTORS_PER_CELL = 128
MIN_CODEWORDS = 8
SAMPLES_PER_CODEWORD = 64
KMEANS_ITERATIONS = 10

_LINKS_SCHEMA = struct_of(id=BIGINT, links=BIGINT, root=BIGINT)


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks for the two halves of a unit vector, and the number of cells to probe per vector (``visits``)."""

    row_words: np.ndarray
    column_words: np.ndarray
    visits: int = 1

    @property
    def cell_count(self) -> int:
        return len(self.row_words) * len(self.column_words)

    def widened(self) -> "MultiIndex":
        """Return a copy of the index that probes 25% more cells, up to the total cell count."""
        return replace(self, visits=min(self.cell_count, math.ceil(self.visits * 1.25)))

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells that each vector probes, nearest first. The first is its assigned cell."""
        blocks = split_into_blocks(
            np.arange(len(unit_vectors)),
            max(len(self.row_words), len(self.column_words)),
        )
        return np.concatenate([self._traverse(unit_vectors[block]) for block in blocks])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over a batch.

        A cell's distance is the sum of its row and column distances. With both sorted, the next nearest cell is
        always the first unprobed cell of some row, so only that frontier needs to be compared.
        """
        first_half, second_half = _split_subvectors(unit_vectors)
        rows, row_distances = _nearest_codewords(
            first_half, self.row_words, self.visits
        )
        columns, column_distances = _nearest_codewords(
            second_half, self.column_words, self.visits
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        vec_idx = np.arange(len(unit_vectors))
        next_column = np.zeros(rows.shape, np.intp)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(unit_vectors), self.visits), np.int32)
        for probe in range(self.visits):
            row = frontier.argmin(axis=1)
            cells[:, probe] = (
                rows[vec_idx, row] * len(self.column_words)
                + columns[vec_idx, next_column[vec_idx, row]]
            )
            next_column[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_distances[vec_idx, row]
                + column_distances[vec_idx, next_column[vec_idx, row]]
            )
        return cells


def find_near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.9,
    target_recall: float = 0.99,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_size: int = 131_072,
    recall_queries: int = 1024,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``min_cosine``, and group them into connected components.

    Returns one row per input row: its id, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether that is its own id). Pairs below the threshold are never
    linked, exact duplicates always are, and other pairs are found with a recall of at least ``target_recall``.

    The codebooks are fitted on at most ``sample_size`` vectors. Recall is then measured, and logged, by comparing
    ``recall_queries`` of them with all rows, and the probe count is increased until the target is met.

    Rows filtered out by :func:`select_valid_vectors` have no links and are kept; a null id gives a null
    ``component_id``. Rows with the same id count as one vector and get the same result. Other columns are ignored,
    and empty input returns no rows.
    """
    valid_vectors = select_valid_vectors(rows, id_col, vector_col)
    distinct_df = valid_vectors.rows.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    distinct_df = checkpointed(distinct_df)
    distinct_vectors = VectorTable(
        distinct_df, distinct_df.count(), valid_vectors.dimension
    )
    if distinct_vectors.count:
        index = fit_index(
            distinct_vectors, min_cosine, target_recall, sample_size, recall_queries
        )
        links_df = checkpointed(
            _find_verified_links(distinct_vectors, index, min_cosine)
        )
    else:
        links_df = empty_dataframe(rows.sparkSession, _LINKS_SCHEMA)

    components_df = connected_components(links_df, "id", "root").toDF(
        "id", "component_id"
    )
    stats_df = links_df.select("id", "links").unionByName(
        components_df, allowMissingColumns=True
    )
    stats_df = stats_df.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("component_id").alias("component_id")
    )

    # Join exact duplicates to their representative on a 128-bit digest to avoid shuffling the vectors.
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias(
        "digest"
    )
    by_vector_df = (
        distinct_df.select(digest, "id", "copies")
        .join(stats_df, "id", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    by_id_df = valid_vectors.rows.select("id", digest).join(by_vector_df, "digest")
    component_id = F.coalesce("component_id", "id")
    return (
        rows.select(F.col(id_col).cast("bigint").alias("id"))
        .join(by_id_df, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def fit_index(
    vectors: VectorTable,
    min_cosine: float,
    target_recall: float,
    sample_size: int,
    recall_queries: int,
) -> MultiIndex:
    """Train the codebooks, and increase the probe count until the target recall is met.

    Recall is checked first on synthetic neighbours exactly at the threshold, which are the hardest to find, and then
    on the true neighbours of the sampled queries, found by brute force.
    """
    rng = np.random.default_rng(0)
    n_codewords = max(
        MIN_CODEWORDS,
        min(math.isqrt(vectors.count // VECTORS_PER_CELL), sample_size // 16),
    )
    sample = vectors.sample(
        min(sample_size, max(recall_queries, n_codewords * SAMPLES_PER_CODEWORD))
    )
    unit_vectors = _l2_normalise(as_matrix(sample["vector"]))
    index = MultiIndex(
        *(
            _train_codebook(half, n_codewords, rng)
            for half in _split_subvectors(unit_vectors)
        )
    )

    anchors = unit_vectors[rng.integers(len(unit_vectors), size=4 * recall_queries)]
    neighbours = _rotate_to_cosine(anchors, min_cosine, rng)
    while (
        index.visits < index.cell_count
        and _pair_recall(index, anchors, neighbours) < target_recall
    ):
        index = index.widened()

    queries = sample.slice(0, recall_queries)
    while True:
        n_found, n_links = measure_recall(vectors, index, queries, min_cosine)
        if n_found >= target_recall * n_links or index.visits == index.cell_count:
            log.info(
                "%d of %d cells find %d of %d sampled links",
                index.visits,
                index.cell_count,
                n_found,
                n_links,
            )
            return index
        index = index.widened()


def measure_recall(
    vectors: VectorTable, index: MultiIndex, queries: pa.Table, min_cosine: float
) -> tuple[int, int]:
    """Return the number of links the index finds for ``queries``, and the number that brute force finds."""
    query_ids = queries["id"].to_numpy()
    query_vectors = _l2_normalise(as_matrix(queries["vector"]))
    query_cells = index.nearest_cells(query_vectors)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_found = n_links = 0
        for batch in batches:
            ids = batch["id"].to_numpy()
            unit_vectors = _l2_normalise(as_matrix(batch["vector"]))
            for block in split_into_blocks(np.arange(len(ids)), len(query_ids)):
                linked = (unit_vectors[block] @ query_vectors.T >= min_cosine) & (
                    ids[block, None] != query_ids
                )
                if (has_links := linked.any(axis=1)).any():
                    cells = index.nearest_cells(unit_vectors[block[has_links]])
                    is_candidate = (
                        _probed_cell_mask(cells, query_cells[:, 0])
                        | _probed_cell_mask(query_cells, cells[:, 0]).T
                    )
                    n_found += int((linked[has_links] & is_candidate).sum())
                    n_links += int(linked.sum())
        yield pa.RecordBatch.from_pydict({"found": [n_found], "links": [n_links]})

    counts_df = vectors.rows.select("id", "vector").mapInArrow(
        count_links, struct_of(found=BIGINT, links=BIGINT)
    )
    return tuple(counts_df.agg(F.sum("found"), F.sum("links")).first())


def _find_verified_links(
    vectors: VectorTable, index: MultiIndex, min_cosine: float
) -> DataFrame:
    """Return one row per tile and linked vector, with its ``links`` count and component ``root`` in that tile."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cells",
                as_lists(
                    index.nearest_cells(_l2_normalise(as_matrix(batch["vector"])))
                ),
            )

    schema = StructType([*vectors.rows.schema, *struct_of(cells=ArrayType(INT))])
    indexed_df = checkpointed(vectors.rows.mapInArrow(add_cells, schema))

    # Group adjacent cells of a grid row into patches, so a vector is shuffled once per patch, not per probed cell.
    max_rows = max(1, TILE_COMPONENTS // vectors.dimension)
    members_per_slice = slice_rows(indexed_df, vectors.count, max_rows)
    cells_per_patch = max(
        1, index.cell_count * members_per_slice // (2 * vectors.count)
    )

    def to_patch_id(cell: Column) -> Column:
        return F.floor(cell / cells_per_patch)

    indexed_df = indexed_df.withColumn("home", F.col("cells")[0])
    member_side = JoinSide(
        indexed_df.withColumn("patch", to_patch_id(F.col("home"))),
        "id",
        members_per_slice,
    )
    probes_df = indexed_df.withColumn(
        "patch", F.explode(F.array_distinct(F.transform("cells", to_patch_id)))
    )
    probes_df = probes_df.withColumn(
        "cells", F.filter("cells", lambda cell: to_patch_id(cell) == F.col("patch"))
    )
    probe_side = JoinSide(
        probes_df, "id", slice_rows(indexed_df, vectors.count * index.visits, max_rows)
    )
    return cogroup_in_tiles(
        member_side,
        probe_side,
        ["patch"],
        partial(_verify_candidates, min_cosine=min_cosine),
        _LINKS_SCHEMA,
    )


def _verify_candidates(
    members: pa.Table, visitors: pa.Table, min_cosine: float
) -> Iterator[Columns]:
    """Compare each cell's members with the vectors that probe it. Yield link counts and roots, not individual pairs."""
    combined = pa.concat_tables([members, visitors], promote_options="default")
    ids, copy_counts, assigned_cells = (
        combined[name].to_numpy() for name in ("id", "copies", "home")
    )
    vectors = _rescale_vectors(as_matrix(combined["vector"]))
    member_probes = as_matrix(members["cells"], np.int32)
    norms = np.linalg.norm(vectors, axis=1)
    node_ids, nodes = np.unique(ids, return_inverse=True)
    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))

    members_by_cell = group_indices_by_value(assigned_cells[: len(members)])
    probe_rows = len(members) + pc.list_parent_indices(visitors["cells"]).to_numpy()
    probes_by_cell = group_indices_by_value(
        pc.list_flatten(visitors["cells"]).to_numpy()
    )
    for cell in members_by_cell.keys() & probes_by_cell.keys():
        member_rows = members_by_cell[cell]
        for query_rows in split_into_blocks(
            probe_rows[probes_by_cell[cell]], len(member_rows)
        ):
            cosines = (
                vectors[query_rows]
                @ vectors[member_rows].T
                / np.outer(norms[query_rows], norms[member_rows])
            )
            linked = (cosines >= min_cosine) & (
                ids[query_rows, None] != ids[member_rows]
            )
            if linked.any():
                # Vectors that probe each other's cells are compared twice; count only the probe from the smaller id.
                linked &= (
                    ids[query_rows, None] < ids[member_rows]
                ) | ~_probed_cell_mask(
                    member_probes[member_rows], assigned_cells[query_rows]
                ).T
                query_idx, member_idx = np.nonzero(linked)
                edges = np.stack((query_rows[query_idx], member_rows[member_idx]))
                np.add.at(
                    link_counts, nodes[edges].ravel(), copy_counts[edges[::-1]].ravel()
                )
                roots = merge_roots(roots, nodes[edges])
    has_links = link_counts > 0
    yield {
        "id": node_ids[has_links],
        "links": link_counts[has_links],
        "root": node_ids[roots[has_links]],
    }


def _probed_cell_mask(cells: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which ``targets`` appear in each row of probed ``cells``."""
    unique_targets, target_idx = np.unique(targets, return_inverse=True)
    row, probe = np.nonzero(np.isin(cells, unique_targets))
    mask = np.zeros((len(cells), len(unique_targets)), bool)
    mask[row, np.searchsorted(unique_targets, cells[row, probe])] = True
    return mask[:, target_idx]


def _pair_recall(
    index: MultiIndex, anchors: np.ndarray, neighbours: np.ndarray
) -> float:
    anchor_cells = index.nearest_cells(anchors)
    neighbour_cells = index.nearest_cells(neighbours)
    return (
        (
            (anchor_cells == neighbour_cells[:, :1])
            | (neighbour_cells == anchor_cells[:, :1])
        )
        .any(axis=1)
        .mean()
    )


def _rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _train_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Train a codebook of at most ``size`` distinct codewords with Lloyd's k-means."""
    codewords = rng.permutation(np.unique(points, axis=0))[:size]
    for _ in range(KMEANS_ITERATIONS):
        blocks = split_into_blocks(np.arange(len(points)), len(codewords))
        labels = np.concatenate(
            [
                _codeword_distances(points[block], codewords).argmin(axis=1)
                for block in blocks
            ]
        )
        codewords = np.array(
            [
                points[rows].mean(axis=0)
                for rows in group_indices_by_value(labels).values()
            ]
        )
    return codewords


def _nearest_codewords(
    points: np.ndarray, codewords: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _codeword_distances(points, codewords)
    order = np.argsort(distances, axis=1)[:, :count]
    return order, np.take_along_axis(distances, order, axis=1)


def _codeword_distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm because it does not affect the ranking."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _split_subvectors(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each vector into two halves. A one-dimensional vector is used for both."""
    middle = unit_vectors.shape[1] // 2
    return unit_vectors[:, : max(1, middle)], unit_vectors[:, middle:]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two, which adds no rounding error, to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
