"""Tests for SimHash fingerprinting and grouping against brute-force reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orbitrail.llm import simhash
from orbitrail.operators.components import connected_components
from orbitrail.schemas import BIGINT, struct_of
from tests.llm.corpus import (
    documents,
    least_reachable,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.rows import collect_sorted_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(values, radius):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) & ALL_BITS).bit_count() <= radius
    ]


def clustered_fingerprints(count):
    """Generate signed fingerprints by flipping a few bits of a parent value; about a third cluster around the first."""
    rng, values = random.Random(0), [2**63]
    while len(values) < count:
        parent = rng.choice([values[0], rng.choice(values), rng.getrandbits(64)])
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark, size):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B\x0bc",
        "a b c d",
        "a b c d e",
        "É é\u00a0x\x1cy İ z w",
        generate_text(1, 50_000),
    ]
    fingerprints_df = documents(spark, enumerate(texts)).withColumn(
        "bits", simhash.fingerprint("text", size)
    )
    assert [
        bits & ALL_BITS
        for _, bits in collect_sorted_rows(fingerprints_df, "doc_id", "bits")
    ] == [reference_fingerprint(text, size) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_comparison_matches_brute_force_in_each_range(radius):
    values = clustered_fingerprints(400)
    starts, ends = np.sort(
        np.random.default_rng(radius).integers(len(values), size=(2, len(values))),
        axis=0,
    )
    batches = simhash.find_close_pairs(
        values, simhash.to_bit_planes(values), starts, ends + 1, list(range(64)), radius
    )
    assert sorted(
        pair for queries, matches in batches for pair in zip(queries, matches)
    ) == [
        (query, candidate)
        for query in range(len(values))
        for candidate in range(starts[query], ends[query] + 1)
        if (int(values[query] ^ values[candidate]) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(0, 5), (10**9, 15), (10**11, 35)])
def test_flipping_four_bits_leaves_at_least_one_key_unchanged(count, tables):
    masks = simhash.build_key_masks(count, 4).tolist()
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_skewed_buckets_preserve_connected_components(spark, either_size):
    values = clustered_fingerprints(700).tolist()
    edges_df = simhash.link_fingerprints(
        table(spark, struct_of(fingerprint=BIGINT), zip(values)), 4
    )
    pairs = find_pairs_within_radius(values, 4)
    expected = least_reachable({value for pair in pairs for value in pair}, pairs)
    assert (
        dict(connected_components(edges_df, "fingerprint", "root").collect())
        == expected
    )


def test_groups_match_all_pairs_comparison(spark):
    texts = [
        None,
        "",
        *(generate_text(seed % 12, 300 + seed % 5) for seed in range(100)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if find_pairs_within_radius([fingerprints[doc_id] for doc_id in pair], 4)
    ]
    groups_df = simhash.simhash_groups(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert dict(
        collect_sorted_rows(groups_df, "doc_id", "component_id")
    ) == least_reachable(range(len(texts)), pairs)


def test_deduplication_keeps_exactly_one_row_per_group(spark, either_size):
    text_a, text_b, text_c, text_d = (generate_text(seed) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (None, text_c),
        (7, text_d),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (9, ""), (8, None)]))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *sorted([(None, text_b), (None, text_c)]),
        (5, text_a),
        (7, text_d),
        (8, None),
    ]
