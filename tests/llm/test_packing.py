"""Tests for tokenization, chunking and sequence packing against the reference tokenizer and an exhaustive search."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orbitrail.llm import tokens
from orbitrail.llm.bin_completion import (
    ItemMultiset,
    best_fit,
    waste_lower_bound,
    pack_bins,
)
from orbitrail.llm.packing import assemble_sequences, pack_documents
from orbitrail.llm.queries import TOKENIZER
from tests.llm.corpus import documents, generate_text, with_clashing_columns

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2009\u3000.,!'é漢🙂7_",
    "  ",
    "'s",
    "'ll",
    "the",
    " word",
    "<|endoftext|>",
]


@cache
def encoder_and_tokenizer(name):
    tokenizer_json = Path(tokens.resolve_tokenizer_path(name)).read_text("utf-8")
    return tokens.CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(text, name=TOKENIZER):
    return (
        encoder_and_tokenizer(name)[1].encode(text or "", add_special_tokens=False).ids
    )


def optimal_bin_count(items, capacity):
    """Return the optimal bin count by bitmask DP, minimizing (closed bins, open bin load) for each subset."""
    best = [(0, 0)]
    for subset in range(1, 1 << len(items)):
        states = (
            (*best[subset ^ 1 << index], size)
            for index, size in enumerate(items)
            if subset >> index & 1
        )
        candidates = (
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in states
        )
        best.append(min(candidates))
    return best[-1][0] + 1


def assert_packing(bins, items, capacity):
    assert sorted(size for contents in bins for size in contents) == sorted(items)
    assert all(0 < sum(contents) <= capacity for contents in bins)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoded = encoder_and_tokenizer(name)[0].encode(pa.array(texts).cast(pa.binary()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encode_text(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    for text in (generate_text(1, 3000), generate_text(2, 3000)):
        (ids,) = encoder_and_tokenizer(TOKENIZER)[0].encode(pa.array([text.encode()]))
        assert np.frombuffer(ids, "<u4").tolist() == encode_text(text)


def test_small_inputs_pack_optimally_even_when_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(600):
        low, high = rng.choice([(1, 100), (15, 60), (20, 45)])
        items = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = pack_bins(items, 100)
        assert_packing(bins, items, 100)
        assert len(bins) == optimal_bin_count(items, 100)
        assert waste_lower_bound(ItemMultiset(items, 100), 100) <= 100 * len(
            bins
        ) - sum(items)
        num_improved += len(bins) < len(best_fit(items, 100))
    assert num_improved > 10


@pytest.mark.parametrize(
    ("low", "high", "saved"), [(1, 2048, 0), (300, 900, 10), (1, 3, 0), (1025, 2048, 0)]
)
def test_large_inputs_terminate_and_use_no_more_bins_than_best_fit(low, high, saved):
    rng = random.Random(1)
    items = [rng.randint(low, high) for _ in range(3000)]
    bins = pack_bins(items, 2048)
    assert_packing(bins, items, 2048)
    assert len(bins) <= len(best_fit(items, 2048)) - saved


def test_packs_each_token_exactly_once_without_gaps(spark, either_size):
    boundary_texts = [" the" * count for count in (62, 63, 64, 127, 128)]
    texts = [
        None,
        "",
        *boundary_texts,
        generate_text(0, 5000),
        *(generate_text(seed, seed % 30) for seed in range(200)),
    ]
    rows = [*enumerate(texts), *[(9, texts[9])] * 100, (None, "no id")]
    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, tokens.resolve_tokenizer_path(TOKENIZER), 64, with_ids=True
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_text(text), 0], "<u4")
        end_offsets = range(len(ids), 0, -64)[::-1]
        for chunk, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id,
                chunk,
                start,
                end - start,
                zlib.crc32(ids[start:end]),
                ids[start:end].tobytes(),
            ] += 1
    assert Counter((*chunk[:5], bytes(chunk.ids)) for chunk in chunks) == expected

    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(chunk.length for chunk in chunks) > 0.95 * 64 * len(sequences)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
