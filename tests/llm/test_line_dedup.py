"""Tests for line deduplication against a reference implementation, and for the underlying perfect hash."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orbitrail.llm.line_dedup import dedup_lines
from orbitrail.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.rows import collect_sorted_rows

BANNER = "Please Accept The Cookies Of This Invented Site"


def reference_line_dedup(texts):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [1, 2, 64, 50_000])
def test_perfect_hash_is_collision_free_and_compact(count):
    high, low = np.random.default_rng(count).integers(
        2**64, size=(2, count), dtype=np.uint64
    )
    # Keys that share their high or low 64 bits must still map to distinct slots.
    high[: count // 2], low[count // 2 :] = high[0], low[-1]
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256


def test_dedup_lines_matches_reference(spark, either_size):
    variants = [
        BANNER,
        BANNER.upper(),
        f"\t {BANNER}\r",
        f"\u00a0{BANNER}",
        BANNER.replace(" ", "  "),
    ]
    length_cases = [
        "x" * 39,
        " " + "y" * 39,
        "z" * 40,
        "🙂" * 39,
        "🙂" * 40,
        "É" * 40,
        "é" * 40,
        "",
    ]
    rng = random.Random(0)
    line_pool = [
        *(variants + length_cases) * 8,
        *(generate_text(seed, 10) for seed in range(120)),
    ]
    texts = [None, "", "\n", BANNER, "\n".join([BANNER, generate_text(1, 12)] * 20_000)]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(200)
    ]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)).repartition(3))
    assert collect_sorted_rows(
        deduped_df, "doc.doc_id", "doc.text", "n_lines", "n_dropped"
    ) == list(reference_line_dedup(texts))


def test_counts_duplicate_rows_and_null_ids_and_preserves_other_columns(
    spark, either_size
):
    text = f"{BANNER}\nown\n{BANNER}"
    docs_df = with_clashing_columns(
        documents(spark, [(doc_id, text) for doc_id in (None, -9, -9, -4, -4)])
    )
    deduped_df = dedup_lines(docs_df).select("doc.*")
    assert deduped_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(deduped_df, "doc_id", "text", "edit")) == {
        (None, "own", "edit"): 1,
        (-9, "own", "edit"): 2,
        (-4, text, "edit"): 2,
    }


def test_corpus_without_shared_lines_is_unchanged(spark, either_size):
    deduped_df = dedup_lines(
        documents(spark, [(1, "\n".join([BANNER] * 9)), (2, None)])
    )
    assert collect_sorted_rows(deduped_df, "doc.doc_id", "n_lines", "n_dropped") == [
        (1, 9, 0),
        (2, 1, 0),
    ]


def test_small_index_lookup_avoids_joins_and_shuffles(spark, capsys):
    dedup_lines(documents(spark, [(doc_id, BANNER) for doc_id in range(9)])).explain()
    assert not re.search("Join|Exchange|Generate", capsys.readouterr().out)
