"""Tests for source mixing against iterative budget reallocation and a sequential scan of documents in key order."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orbitrail.llm.mixing import cycling_weights, fixed_weights, mix_documents, plan_mix
from orbitrail.llm.texts import first_words, word_count
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.rows import collect_sorted_rows

# Sorted by code point. UTF-16 ordering would swap the last two names.
SOURCES = {
    "A": 150,
    "B": 3,
    "a10": 25,
    "a9": 1,
    "wordless": 0,
    "～": 40,
    "🙂": 2,
    None: 12,
}


def words_in(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        (generate_text(rng.random(), rng.randint(0, 60)), source)
        for source in Counter(SOURCES).elements()
    ]
    texts += [(None, "wordless"), (" \n", "wordless"), (None, "A")]
    return [(doc_id, text, "aa", source) for doc_id, (text, source) in enumerate(texts)]


def reference_mixing_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (sum(sizes.values()) - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def test_word_count_and_truncation_split_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " ",
        "a",
        "b",
        " é\u00a0x\x0by\r\n\x1cz ",
        generate_text(0, 100_000),
    ]
    counts_df = documents(spark, enumerate(texts)).withColumn(
        "words", word_count("text")
    )
    assert [
        count for _, count in collect_sorted_rows(counts_df, "doc_id", "words")
    ] == list(map(words_in, texts))
    truncated_df = documents(spark, [(2, texts[5]), (1, "a")]).select(
        first_words("text", F.col("doc_id"))
    )
    assert collect_sorted_rows(truncated_df, "*") == [(" é\u00a0x\x0by",), ("a",)]


def test_plan_allocates_exact_budget_per_source(spark, rows, either_size):
    docs_df = with_clashing_columns(documents(spark, rows))
    plan = {
        row.doc_id: row
        for row in plan_mix(
            docs_df.repartition(5), cycling_weights([1, 2, 3])
        ).collect()
    }
    sizes = {
        source: sum(words_in(row[1]) for row in rows if row[3] == source)
        for source in SOURCES
    }
    targets = reference_mixing_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(SOURCES)}
    )
    assert len(plan) == len(rows)
    assert (
        1
        < sum(targets[source] < 3 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )

    remaining_budget = {
        source: round(targets[source]) % max(sizes[source], 1) for source in SOURCES
    }
    for doc in docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).collect():
        size = words_in(doc.text)
        epochs = round(targets[doc.source]) // max(sizes[doc.source], 1)
        extra_words = min(size, remaining_budget[doc.source])
        remaining_budget[doc.source] -= extra_words
        target = pytest.approx(targets[doc.source])
        assert plan[doc.doc_id][1:] == (
            size,
            sizes[doc.source],
            target,
            epochs * size + extra_words,
        )


def test_mixed_word_counts_match_plan(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    mixed_df = mix_documents(docs_df, cycling_weights([1, 2, 3]))
    word_counts = Counter()
    prefix_checks = defaultdict(list)
    for doc in mixed_df.collect():
        word_counts[doc.doc_id] += words_in(doc.text)
        if doc.text != rows[doc.doc_id][1]:
            prefix_checks[doc.source].append(rows[doc.doc_id][1].startswith(doc.text))
    assert mixed_df.columns == docs_df.columns
    assert word_counts == Counter(
        dict(
            collect_sorted_rows(
                plan_mix(docs_df, cycling_weights([1, 2, 3])), "doc_id", "taken"
            )
        )
    )
    assert prefix_checks and all(checks == [True] for checks in prefix_checks.values())


def test_plan_handles_custom_sizes_unweighted_sources_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [
            *[(None, "x", None, "kept", 10)] * 3,
            (1, "x", None, "other", 15),
            (2, "x", None, "kept"),
        ],
    )
    plan_df = plan_mix(
        docs_df, fixed_weights({"kept": 1, "absent": 5}), size=F.col("n_chars")
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        *[(None, 45.0, 15)] * 3,
        (1, 0.0, 0),
        (2, 45.0, 0),
    ]


def test_targets_are_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")]),
        cycling_weights([1]),
        share=9,
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 3.0, 3),
    ]


def test_empty_documents_get_no_extra_epoch_when_budget_ends_on_epoch_boundary(spark):
    texts = ["one two three", *[""] * 60]
    rows = [(text, "aa", source) for source in ("full", "unwanted") for text in texts]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    mixed_df = mix_documents(docs_df, fixed_weights({"full": 1}), max_epochs=2)
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == {
        (doc_id,): 2 for doc_id in range(len(texts))
    }
