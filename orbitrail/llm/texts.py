"""Helpers for applying Python functions to text columns in size-bounded Arrow batches."""

import re
import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orbitrail.schemas import BIGINT, STRING

# Approximate bytes of text per call to a batch function. A single longer text is passed whole.
SLICE_BYTES = 1 << 21
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
_WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")


def map_texts(
    make_batch_fn: Callable[[], Callable],
    return_type: DataType,
    text: Column | str,
    *cols: Column,
) -> Column:
    """Apply ``batch_fn(texts, *cols)`` as a UDF that takes Arrow arrays and returns one value per row.

    ``make_batch_fn`` runs once per task, so it can set up models and caches. Texts are passed as UTF-8 bytes, with
    nulls as empty strings and malformed sequences replaced by U+FFFD. No other columns are sent to Python.

    Spark's default 64 MB batch is held in several copies by the JVM and the worker, outside any heap limit.
    If the session has no batch size configured, it is therefore set to ``SLICE_BYTES``. This does not affect results.
    """
    arrow_type = to_arrow_type(return_type)
    slice_bytes = SLICE_BYTES
    if SparkSession.active().conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        SparkSession.active().conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            byte_offsets = packed(columns[0])[1][:-1]
            slice_starts = np.flatnonzero(
                np.diff(byte_offsets // slice_bytes, prepend=-1)
            )
            for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
                yield pa.array(
                    batch_fn(*(column[start:end] for column in columns)), arrow_type
                )
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    inputs = [F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary"), *cols]
    return map_slices(
        F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


def packed(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's start offset plus the final end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_list(texts: pa.BinaryArray) -> list[bytes]:
    """Convert a binary array to a list of Python bytes, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def iter_word_batches(text: bytes, batch_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Yield all words in batches of about ``batch_bytes``, to avoid splitting a very large text all at once."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + batch_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""

    def count_words(texts: pa.BinaryArray) -> np.ndarray:
        data, offsets = packed(texts)
        return np.diff(
            np.searchsorted(_word_end_offsets(data, offsets), offsets, side="right")
        )

    return map_texts(lambda: count_words, BIGINT, text)


def first_words(text: Column | str, num_words: Column) -> Column:
    """Truncate a text to ``num_words`` words, preserving whitespace. Requires 1 <= ``num_words`` <= word count."""

    def truncate_batch(texts: pa.BinaryArray, counts: pa.Array) -> list[str]:
        data, offsets = packed(texts)
        word_ends = _word_end_offsets(data, offsets)
        last_word_indices = (
            np.searchsorted(word_ends, offsets[:-1], side="right")
            + counts.to_numpy()
            - 1
        )
        return [
            data[start:end].tobytes().decode()
            for start, end in zip(offsets, word_ends[last_word_indices])
        ]

    return map_texts(lambda: truncate_batch, STRING, text, num_words)


def _word_end_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    return np.flatnonzero(~is_space & is_boundary[1:]) + 1


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
