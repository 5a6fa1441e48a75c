"""Turning documents into token ids, and long ones into pieces."""

import json
import os
import struct
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType
from tokenizers import Tokenizer

from orbitrail.llm.texts import to_bytes_list, map_texts, packed
from orbitrail.schemas import BIGINT, INT, struct_of

# Once an encoder's words and ids take this many bytes, it forgets the later half. Common words come early.
CACHE_BYTES = 1 << 23

# The tokenizer is asked about this many new words at a time.
_WORDS_PER_CALL = 1024

_SEPARATORS, _PUNCTUATION = b" \n", b".,;:!?"
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_CHUNK_SCHEMA = struct_of(piece=INT, start=BIGINT, length=BIGINT, ids_crc32=BIGINT)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    *,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The tokens of each whole text, and then ``end_id``, in pieces of at most ``max_tokens``.

    Only longer documents are cut, and only their first piece may be short. Returns the id, the number of the
    ``piece``, its ``start`` among the document's tokens, its ``length`` and ``ids_crc32``. The checksum is of
    ``ids``, little-endian unsigned 32-bit numbers, which ``with_ids`` returns too.

    A null text is empty, and so one token long. A repeated row is a document of its own, and so is one without an
    id. Other columns are ignored, and an empty table gives no rows. Executors need not see ``tokenizer_path``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    ending = end_id.to_bytes(4, "little")

    def cut(ids: bytes) -> list[tuple]:
        count = len(ids) // 4
        bounds = pairwise(
            [0, *range((count - 1) % max_tokens + 1, count + 1, max_tokens)]
        )
        return [
            (
                piece,
                start,
                end - start,
                zlib.crc32(part := ids[4 * start : 4 * end]),
                *[part] * with_ids,
            )
            for piece, (start, end) in enumerate(bounds)
        ]

    def make_step():
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # A worker process keeps a broadcast value from task to task, and so the words that it has encoded.
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["definition"])
        return lambda texts: [
            cut(ids + ending) for ids in shared.value["encoder"].encode(texts)
        ]

    schema = (
        StructType([*_CHUNK_SCHEMA, *struct_of(ids=BinaryType())])
        if with_ids
        else _CHUNK_SCHEMA
    )
    return docs.select(
        id_col, F.inline(map_texts(make_step, ArrayType(schema), text_col))
    )


class CachingEncoder:
    """Gives the ids that a tokenizer gives for whole texts, but asks it only once for each distinct word.

    A byte-level tokenizer never merges across the start of white space, or from a letter into punctuation. So texts
    are cut there, and the ids of their words are gathered by Arrow. Other tokenizers get the texts whole.
    """

    def __init__(self, definition: str):
        self._token_bytes = _token_byte_lengths(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if self._token_bytes is None:
            return to_bytes_list(self._ask(texts))
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        data, offsets = packed(texts)
        cuts = _find_word_boundaries(data, offsets)

        # Words are numbered as they first appear, so the known ones keep their numbers and the new ones follow.
        known = len(self._words)
        numbered = pa.concat_arrays(
            [self._words, _split_at_offsets(data, cuts)]
        ).dictionary_encode()
        new = numbered.dictionary[known:]
        new_ids = [
            self._ask_words(new.slice(first, _WORDS_PER_CALL))
            for first in range(0, len(new), _WORDS_PER_CALL)
        ]
        self._words, self._ids = numbered.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )

        ids, starts = packed(self._ids.take(numbered.indices[known:]))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(starts[np.searchsorted(cuts, offsets)].tolist())
        ]

    def _ask_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Every string costs the tokenizer as much as a few words, so most words go to it joined into one.

        Those that open with white space and end without any part from each other as they did from their texts.
        """
        data, offsets = packed(words)
        joins = (
            np.isin(data[offsets[:-1]], list(_SEPARATORS))
            & _ends_non_whitespace_char(data)[offsets[1:] - 1]
        )
        joined, word_ends = packed(words.filter(joins))
        ids = np.frombuffer(self._ask(pa.array([joined.tobytes()]))[0].as_py(), "<u4")
        id_ends = 4 * np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        answers = pa.concat_arrays(
            [_split_at_offsets(ids, id_ends), self._ask(words.filter(~joins))]
        )
        return answers.take(np.argsort(np.argsort(~joins, kind="stable")))

    def _ask(self, texts: pa.BinaryArray) -> pa.LargeBinaryArray:
        strings = [text.decode() for text in to_bytes_list(texts)]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(
            [struct.pack(f"<{len(found)}I", *found.ids) for found in encodings],
            pa.large_binary(),
        )


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """How many bytes each id stands for, if the tokenizer splits at words. Its names have a character for each."""
    if not _splits_at_words(definition):
        return None
    ids = definition["model"]["vocab"] | {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    sizes = np.zeros(max(ids.values()) + 1, np.int64)
    sizes[list(ids.values())] = list(map(len, ids))
    return sizes


def _splits_at_words(definition: dict) -> bool:
    """Whether a tokenizer is plain byte-level BPE, with no added token that reaches across a cut."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            all(
                0x20 < code < 0x7F and code not in _PUNCTUATION
                for code in token["content"].encode()
            )
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which no token can continue: the ends of texts, and where white space or punctuation follows a word."""
    before, after = data[:-1], data[1:]
    is_letter = (before | 0x20) - ord("a") < 26

    def precedes(codes: bytes) -> np.ndarray:
        return np.logical_or.reduce([after == code for code in codes])

    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _ends_non_whitespace_char(before) & precedes(
        _SEPARATORS
    ) | is_letter & precedes(_PUNCTUATION)
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Whether each byte surely ends a character that is no white space."""
    # No white space is encoded in two bytes from U+00C0 on, nor in three from U+4000 on.
    is_solid = (data > 0x20) & (data < 0x7F)
    is_solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_solid[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    return is_solid


def _split_at_offsets(data: np.ndarray, cuts: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
