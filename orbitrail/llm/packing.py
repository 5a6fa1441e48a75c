"""Packing of documents into training sequences with minimal padding and no unnecessary splits."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitrail.llm.bin_completion import pack_bins
from orbitrail.llm.tokens import tokenize_into_chunks
from orbitrail.schemas import BIGINT, struct_of
from orbitrail.session import shuffle_partitions
from orbitrail.sources.workspace import checkpointed

# Chunks are hash-partitioned into pools of about this many tokens, each packed by one task. Every pool follows the
# corpus's length distribution, so packing them independently costs roughly one partially filled sequence per pool.
POOL_TOKENS = 1 << 24
POOL_PIECES = 1 << 17

_PLACEMENT_SCHEMA = struct_of(sequence_id=BIGINT, offset=BIGINT)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    *,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Chunk documents with :func:`tokenize_into_chunks` and pack with :func:`pack_pieces`. See both for edge cases."""
    chunks = tokenize_into_chunks(
        docs,
        tokenizer_path,
        max_tokens,
        end_id,
        with_ids=with_ids,
        id_col=id_col,
        text_col=text_col,
    )
    return pack_pieces(chunks, max_tokens)


def pack_pieces(chunks: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``max_tokens``.

    Every row is assigned exactly once, including duplicates, and offsets are contiguous from 0. Ties in length are
    broken by row order, so reruns on the same files are deterministic. Empty input returns no rows.
    """

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, max_tokens)

    # Partition by row number so that duplicate chunks do not all hash to the same pool.
    numbered = checkpointed(
        chunks.withColumn("row_no", F.monotonically_increasing_id())
    )
    chunk_count, token_count = numbered.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    pool_count = max(chunk_count // POOL_PIECES, token_count // POOL_TOKENS) + 1
    pooled = numbered.withColumn(
        "pool", F.pmod(F.xxhash64("row_no"), F.lit(pool_count))
    )
    # Pools are small but compute-heavy, so repartition explicitly to stop AQE from coalescing their partitions.
    pooled = pooled.repartition(
        shuffle_partitions(chunks.sparkSession), "pool"
    ).groupBy("pool")
    return pooled.applyInArrow(pack, StructType([*chunks.schema, *_PLACEMENT_SCHEMA]))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunks packed ``with_ids`` into each sequence's ``ids``, along with the chunk start ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _pack_pool(chunks: pa.Table, max_tokens: int) -> pa.Table:
    """Bin-pack the chunk lengths, then assign each placement to a chunk of the matching length."""
    chunks = chunks.sort_by([("length", "ascending"), ("row_no", "ascending")])
    sequences = pack_bins(chunks["length"].to_numpy().tolist(), max_tokens)
    base_sequence_id = chunks["pool"][0].as_py() << 32
    placements = [
        (length, base_sequence_id + sequence_index, offset)
        for sequence_index, lengths in enumerate(sequences)
        for length, offset in zip(lengths, accumulate(lengths, initial=0))
    ]
    _, sequence_ids, offsets = zip(*sorted(placements))
    packed = chunks.drop_columns(["row_no", "pool"]).append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))
