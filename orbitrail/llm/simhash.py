"""Near-duplicate document detection using SimHash, with bit-sliced fingerprint comparison.

Fingerprints follow Charikar (2002), and the candidate hash tables follow Manku, Jain and Das Sarma (2007): when split
into blocks, two fingerprints within Hamming distance r differ in at most r blocks, so there are no false negatives.

Within a table, fingerprints are stored as bit planes: each machine word holds the same bit of 64 fingerprints. One
bitwise operation therefore updates 64 distances, which carry-save adders accumulate in separate bit planes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orbitrail.llm.texts import to_bytes_list, map_texts, iter_word_batches
from orbitrail.llm.tiles import slice_rows
from orbitrail.operators.arrays import Columns, map_groups
from orbitrail.operators.components import connected_components, merge_roots
from orbitrail.operators.joins import broadcast_if_small, for_skewed_join
from orbitrail.schemas import BIGINT, struct_of
from orbitrail.sources.workspace import checkpointed

SEED = 42

# Key length is chosen to give about this many fingerprints per bucket. Skewed buckets are split into slices.
ROWS_PER_BUCKET = 2048
MOST_SLICE_ROWS = 32_768

# After each batch of this many bit planes, prune the blocks in which every distance exceeds the threshold.
PLANES_PER_RUN = 8

_EDGES_SCHEMA = struct_of(fingerprint=BIGINT, root=BIGINT)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased word shingles, including
    duplicates. Text shorter than ``shingle_words`` is a single shingle. Null text, or text with no words, gives zero.
    """

    def fingerprint_batch(texts: pa.BinaryArray) -> np.ndarray:
        bits = [
            _majority_bits(text.lower(), shingle_words) for text in to_bytes_list(texts)
        ]
        return np.packbits(bits, bitorder="little").view("<i8")

    return map_texts(lambda: fingerprint_batch, BIGINT, text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with its id, ``fingerprint`` and ``component_id``, the
    minimum id in its group. Null ids are ignored unless the group has no other id. Null and empty texts have
    fingerprint zero and are matched normally. Other columns are ignored, and empty input returns no rows.
    """
    hashed = docs.select(
        F.col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    hashed = checkpointed(hashed)
    distinct = checkpointed(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    # Checkpoint the edges, since two Python UDFs in one task would each occupy a worker process.
    edges = checkpointed(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    components = connected_components(edges, "fingerprint", "root").toDF(
        "fingerprint", "component"
    )
    members = distinct.join(components, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = hashed.join(
        members.join(for_skewed_join(component_ids, "component"), "component"),
        "fingerprint",
    )
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each group from :func:`simhash_groups`, preserving all columns.

    Null ids sort last, and duplicate rows are kept only once.
    """
    row_key = F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    ).alias("identity")
    keyed_texts = docs.select(row_key, F.col(text_col).alias("text"))
    groups = simhash_groups(keyed_texts, shingle_words, max_distance, id_col="identity")

    # Most documents are canonical and occur once. Joining against only the rest usually avoids shuffling the text.
    is_canonical = (F.col("identity") == F.col("component_id")).alias("leads")
    key_counts = groups.groupBy("identity", is_canonical).count()
    duplicate_keys = broadcast_if_small(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(row_key, F.struct("*").alias("doc"))
    deduped = keyed_docs.join(duplicate_keys, "identity", "left_anti")
    if not (repeated_keys := duplicate_keys.where("leads")).isEmpty():
        deduped = deduped.union(
            keyed_docs.join(repeated_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("doc.*")


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint``-``root`` edges with the same connectivity as all close pairs of distinct fingerprints."""
    count = fingerprints.count()
    masks = build_key_masks(count, max_distance)
    entries = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    entries = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

    num_slices = F.ceil(
        F.count("*") / slice_rows(fingerprints, count * len(masks), MOST_SLICE_ROWS)
    ).alias("slices")
    skewed_buckets = broadcast_if_small(
        entries.groupBy("mask", "key").agg(num_slices).where(F.col("slices") > 1)
    )
    salted = entries.join(skewed_buckets, ["mask", "key"], "left").fillna(1, ["slices"])
    salted = salted.withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices"))
    salted = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tiles = salted.select(
        "mask",
        "key",
        F.least("slice", "other").alias("low_slice"),
        F.greatest("slice", "other").alias("high_slice"),
        "slice",
        "fingerprint",
    )
    link_fn = partial(_link_tiles, max_distance=max_distance)
    return map_groups(
        tiles,
        ["mask", "key", "low_slice", "high_slice"],
        link_fn,
        _EDGES_SCHEMA,
        order="slice",
    )


def build_key_masks(count: int, max_distance: int) -> np.ndarray:
    """Build each hash table's key bitmask for ``count`` fingerprints. More blocks mean longer keys and more tables."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    key_bits = (count // ROWS_PER_BUCKET).bit_length()
    blocks = next(
        (
            blocks
            for blocks in range(max_distance + 1, 64)
            if 64 - 64 * max_distance / blocks >= key_bits
        ),
        64,
    )
    masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    return np.array(
        [sum(subset) for subset in combinations(masks, blocks - max_distance)],
        np.uint64,
    ).view(np.int64)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    counts, num_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return 2 * counts > num_shingles


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, has_shingles = [], False
    for batch in iter_word_batches(text):
        words += batch
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])


def _link_tiles(columns: Columns, opens_tile: np.ndarray, max_distance: int) -> Columns:
    """Compare fingerprints within each tile of a batch and return a star graph for each connected component.

    A single-slice tile compares each row with the rows after it. A two-slice tile compares one slice with the other.
    """
    values = columns["fingerprint"]
    rows = np.arange(len(opens_tile))
    is_slice_start = opens_tile | (np.diff(columns["slice"], prepend=0) != 0)
    start = np.where(
        columns["low_slice"] == columns["high_slice"],
        rows + 1,
        _run_ends(is_slice_start),
    )
    end = _run_ends(opens_tile)

    planes, root = to_bit_planes(values), rows
    for mask in np.unique(columns["mask"]).tolist():
        probes = rows[(columns["mask"] == mask) & (start < end)]
        free_bits = [bit for bit in range(64) if not mask >> bit & 1]
        for query, match in find_close_pairs(
            values[probes], planes, start[probes], end[probes], free_bits, max_distance
        ):
            root = merge_roots(root, np.stack((probes[query], match)))
    return {"fingerprint": values[root != rows], "root": values[root[root != rows]]}


def _run_ends(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))[
        np.cumsum(is_run_start)
    ]


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[bit, block]`` comes from ``values[64 * block + lane]``."""
    padded = np.pad(values.astype("<i8"), (0, -len(values) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<i8"
    )


def find_close_pairs(
    queries: np.ndarray,
    planes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    bits: list[int],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of queries and of stored values in their ranges that differ in at most ``max_distance`` ``bits``.

    Each iteration advances every query by one block of its range, which bounds the number of pairs in memory.
    """
    query = np.arange(len(queries))
    block = start // 64
    while len(query):
        # Shifting by the full width of a word gives zero in NumPy.
        lanes = (-1 << (start[query] - 64 * block).clip(0, 64)) & ~(
            -1 << (end[query] - 64 * block).clip(0, 64)
        )
        hits, lanes = _filter_by_hamming_distance(
            queries[query], planes, block, lanes, bits, max_distance
        )
        if len(hits):
            hit_idx, lane = np.nonzero(
                np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, 64)
            )
            yield query[hits[hit_idx]], 64 * block[hits[hit_idx]] + lane
        has_next_block = 64 * (block + 1) < end[query]
        query = query[has_next_block]
        block = block[has_next_block] + 1


def _filter_by_hamming_distance(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    bits: list[int],
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the ``lanes`` of its block. Return the matching query indices and their lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds max_distance.
    width = max(1, max_distance.bit_length())
    bias = (1 << width) - 1 - max_distance
    counter = [np.full(len(queries), -(bias >> level & 1)) for level in range(width)]
    indices = np.arange(len(queries))
    for offset in range(0, len(bits), PLANES_PER_RUN):
        diff_planes = [
            planes[bit][blocks] ^ -(queries >> bit & 1)
            for bit in bits[offset : offset + PLANES_PER_RUN]
        ]
        lanes = lanes & ~_add_carry_save(counter, diff_planes)
        active = np.flatnonzero(lanes)
        indices, queries, blocks, lanes, *counter = (
            arr[active] for arr in (indices, queries, blocks, lanes, *counter)
        )
        if not len(active):
            break
    return indices, lanes


def _add_carry_save(counter: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit planes to a bit-sliced counter (least significant plane first). Return the lanes that overflowed.

    A full adder adds two addends to a plane and saves the carry for the next, halving the work at each level.
    """
    for level in range(len(counter)):
        carries = []
        for a, b in zip_longest(addends[::2], addends[1::2], fillvalue=0):
            half_sum = counter[level] ^ a
            carries.append(counter[level] & a | half_sum & b)
            counter[level] = half_sum ^ b
        addends = carries
    return reduce(np.bitwise_or, addends)
