"""Line-level deduplication of boilerplate shared across documents, such as banners, menus and licence notices.

Distinct lines are counted by their 128-bit hash and partitioned into shards. Each shard is a minimal perfect hash
over three arrays: fingerprints, document counts, and the id of the document that retains each line. Documents probe
this index by hash, so line text is never exploded, joined or shuffled.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType
from xxhash import xxh3_128_digest

from orbitrail.llm.perfect_hash import PerfectHash
from orbitrail.llm.texts import to_bytes_list, map_texts
from orbitrail.llm.tiles import JoinSide, cogroup_in_tiles, group_indices_by_value
from orbitrail.operators.arrays import Columns
from orbitrail.operators.joins import for_skewed_join
from orbitrail.schemas import BIGINT, STRING, struct_of
from orbitrail.sources.workspace import checkpointed

SHARD_LINES = 1 << 16

# Broadcast the index if it has at most this many lines (20.4 bytes each). For a larger index, shuffle the probes
# to its shards instead, with TILE_PROBES probes per task.
BROADCAST_LINES = 3_000_000
TILE_PROBES = 1 << 19

# Replaces null ids and sorts before all other ids.
_NULL_ID_SENTINEL = -(2**63)

_ARRAY_DTYPES = {
    "words": "<u8",
    "level_words": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = struct_of(shard=BIGINT, **dict.fromkeys(_ARRAY_DTYPES, BinaryType()))
_HASHES_SCHEMA = ArrayType(struct_of(high=BIGINT, low=BIGINT))
_DROPPED_LINES_SCHEMA = struct_of(id=BIGINT, digest=BIGINT, low=BIGINT)

# The text field is null when the document is unchanged.
_DEDUP_RESULT_SCHEMA = struct_of(text=STRING, n_lines=BIGINT, n_dropped=BIGINT)


class LineIndex(NamedTuple):
    """Line index with one row of arrays per non-empty shard. Lines are sharded by hash modulo ``shard_count``."""

    shards: DataFrame
    shard_count: int
    line_count: int


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, returning each row as a ``doc`` struct with ``n_lines`` and ``n_dropped``.

    A line's dedup key is its text with surrounding whitespace stripped and ASCII letters lowercased. If a key has at
    least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are removed from all
    of them except the one with the highest id. The remaining lines are rejoined with line feeds.

    Null or empty text counts as one empty line and is left unchanged. Every row counts as a document, including
    duplicates, and all rows that share the highest id retain the line. Null ids sort lowest. No rows are dropped,
    other columns pass through inside ``doc`` regardless of their names, and empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("a line is shared by two documents at the least")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.col(text_col).alias("text"),
    )
    index = build_index(rows, min_chars)
    probe_fn = (
        _probe_with_broadcast
        if index.line_count <= BROADCAST_LINES
        else _probe_with_shuffle
    )
    deduped = probe_fn(rows, index, min_chars, min_documents)
    doc = F.col("doc").withField(f"`{text_col}`", F.coalesce("edit.text", "text"))
    return deduped.select(doc.alias("doc"), "edit.n_lines", "edit.n_dropped")


def build_index(rows: DataFrame, min_chars: int) -> LineIndex:
    """Count documents per distinct line from ``id`` and ``text`` rows, and build each index shard in a task.

    Lines that occur in only one document are not indexed: a fingerprint mismatch implies a count of one.
    """
    hashes = rows.select("id", F.inline(_distinct_hashes(min_chars)))
    lines = hashes.groupBy("high", "low").agg(
        F.count("*").alias("documents"), F.max("id").alias("keeper")
    )
    lines = checkpointed(lines.where(F.col("documents") > 1))
    line_count = lines.count()
    shard_count = line_count // SHARD_LINES + 1
    shards = lines.withColumn("shard", F.pmod("high", F.lit(shard_count))).groupBy(
        "shard"
    )
    return LineIndex(
        shards.applyInArrow(_build_shard, _SHARD_SCHEMA), shard_count, line_count
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    arrays = {
        "words": perfect_hash.words,
        "level_words": perfect_hash.level_words,
        "fingerprints": low[slot_order],
        "counts": lines["documents"].to_numpy()[slot_order].clip(max=2**32 - 1),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    buffers = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **buffers})


class _Shard:
    def __init__(self, buffers: Mapping[str, bytes]):
        words, level_words, self._fingerprints, self._counts, self._keepers = (
            np.frombuffer(buffers[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        self._perfect = PerfectHash(words, level_words)

    def must_go(
        self, high: np.ndarray, low: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines to drop: those that reach ``min_documents`` and are retained by a different id."""
        high = high.view(np.uint64)
        low = low.view(np.uint64)
        slots = self._perfect.slots(high, low)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == low)
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != ids)
        )


def _probe_with_broadcast(
    rows: DataFrame, index: LineIndex, min_chars: int, min_documents: int
) -> DataFrame:
    """Broadcast the index and probe it locally to avoid shuffling the documents."""
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_count = index.shard_count

    def make_dedup_fn():
        shards = {shard["shard"]: _Shard(shard) for shard in broadcast_shards.value}

        def dedup_batch(texts: pa.BinaryArray, ids: pa.Array) -> list[tuple]:
            lines = _HashedLines(texts, min_chars)
            doc_ids = ids.to_numpy()[lines.row]
            drop_mask = np.zeros(len(lines.row), bool)
            for shard_id, indices in group_indices_by_value(
                lines.high % shard_count
            ).items():
                if shard_id in shards:
                    probes = lines.high[indices], lines.low[indices], doc_ids[indices]
                    drop_mask[indices] = shards[shard_id].must_go(
                        *probes, min_documents
                    )
            return lines.without(drop_mask)

        return dedup_batch

    return rows.withColumn(
        "edit", map_texts(make_dedup_fn, _DEDUP_RESULT_SCHEMA, "text", F.col("id"))
    )


def _probe_with_shuffle(
    rows: DataFrame, index: LineIndex, min_chars: int, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to their index shards, then join each document to its list of lines to drop."""

    def dedup_batch(texts: pa.BinaryArray, drop_hashes: pa.ListArray) -> list[tuple]:
        lines = _HashedLines(texts, min_chars)
        to_drop = [set(hashes or ()) for hashes in drop_hashes.to_pylist()]
        return lines.without(
            np.array(
                [
                    low in to_drop[row]
                    for row, low in zip(lines.row, lines.low.tolist())
                ],
                bool,
            )
        )

    rows = rows.withColumn("digest", F.xxhash64("text"))
    probes = rows.select("id", "digest", F.inline(_distinct_hashes(min_chars)))
    probes = checkpointed(probes).withColumn(
        "shard", F.pmod("high", F.lit(index.shard_count))
    )
    dropped_lines = cogroup_in_tiles(
        JoinSide(checkpointed(index.shards), F.col("shard"), 1),
        JoinSide(probes, F.struct("id", "digest", "low"), TILE_PROBES),
        ["shard"],
        partial(_probe_shard, min_documents=min_documents),
        _DROPPED_LINES_SCHEMA,
    )
    dropped_by_doc = dropped_lines.groupBy("id", "digest").agg(
        F.collect_set("low").alias("lost")
    )
    joined = rows.join(
        for_skewed_join(dropped_by_doc, "id", "digest"), ["id", "digest"], "left"
    )
    return joined.withColumn(
        "edit",
        map_texts(lambda: dedup_batch, _DEDUP_RESULT_SCHEMA, "text", F.col("lost")),
    )


def _probe_shard(
    shard: pa.Table, probes: pa.Table, min_documents: int
) -> Iterator[Columns]:
    columns = {
        name: probes[name].to_numpy() for name in ("high", *_DROPPED_LINES_SCHEMA.names)
    }
    drop_mask = _Shard(shard.to_pylist()[0]).must_go(
        columns["high"], columns["low"], columns["id"], min_documents
    )
    yield {name: columns[name][drop_mask] for name in _DROPPED_LINES_SCHEMA.names}


def _distinct_hashes(min_chars: int) -> Column:
    """Return an array column with the hash of each distinct line key in the ``text`` column."""

    def hash_batch(texts: pa.BinaryArray) -> pa.ListArray:
        digests = [
            {digest for _, digest in _hash_lines(text.split(b"\n"), min_chars)}
            for text in to_bytes_list(texts)
        ]
        high, low = _split_digests(
            [digest for doc_digests in digests for digest in sorted(doc_digests)]
        )
        offsets = np.cumsum([0, *map(len, digests)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([high, low], ["high", "low"])
        )

    return map_texts(lambda: hash_batch, _HASHES_SCHEMA, "text")


class _HashedLines:
    """A batch of texts split into lines, with the ``row`` and hash halves of each line that meets ``min_chars``."""

    def __init__(self, texts: pa.BinaryArray, min_chars: int):
        self._lines = [text.split(b"\n") for text in to_bytes_list(texts)]
        hashed = [
            (row, *entry)
            for row, lines in enumerate(self._lines)
            for entry in _hash_lines(lines, min_chars)
        ]
        self.row = np.array([row for row, _, _ in hashed], np.intp)
        self._line_no = np.array([line_no for _, line_no, _ in hashed], np.intp)
        self.high, self.low = _split_digests([digest for _, _, digest in hashed])

    def without(self, drop_mask: np.ndarray) -> list[tuple[str | None, int, int]]:
        """Drop the masked lines and return ``(text, n_lines, n_dropped)`` per row. Text is None if unchanged."""
        results = [(None, len(lines), 0) for lines in self._lines]
        dropped_line_nos = self._line_no[drop_mask]
        for row, indices in group_indices_by_value(self.row[drop_mask]).items():
            dropped = set(dropped_line_nos[indices].tolist())
            deduped_text = b"\n".join(
                line
                for line_no, line in enumerate(self._lines[row])
                if line_no not in dropped
            )
            results[row] = deduped_text.decode(), len(self._lines[row]), len(dropped)
        return results


def _hash_lines(lines: list[bytes], min_chars: int) -> Iterator[tuple[int, bytes]]:
    for line_no, line in enumerate(lines):
        # On bytes, strip and lower affect only ASCII. A code point is at most four bytes, so long keys skip decoding.
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            yield line_no, xxh3_128_digest(key.lower())


def _split_digests(digests: list[bytes]) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    )
