"""Tests for language identification accuracy on held-out text."""

import pytest
from pyspark.sql import functions as F

from orbitrail.llm import queries
from orbitrail.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tests.llm.corpus import SYLLABLES, documents, generate_text, with_clashing_columns
from tests.rows import collect_sorted_rows

TRAINING_ROWS = [
    (seed, generate_text(seed, 200, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (1, None, "aa"),
        (2, "12 34", "digits"),
        (3, generate_text(0), None),
    ]
    return train_dictionaries(
        with_clashing_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def predict_languages(spark, texts, dictionaries):
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", identify_language("text", dictionaries).alias("as")
    )
    return [row[1:] for row in collect_sorted_rows(result_df, "doc_id", "as.*")]


def test_accuracy_on_held_out_documents(spark, medium_capture):
    labelled_df = queries.language_id(spark, medium_capture).join(
        queries.read_corpus(spark, medium_capture, "documents"), "doc_id"
    )
    held_out = labelled_df.where("held_out").collect()
    assert 200 < len(held_out) < 300
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)
    assert all(0 <= row.score <= 1 for row in held_out)


def test_identifies_short_long_and_uppercase_texts_with_clear_margin(
    spark, dictionaries
):
    cases = [
        (generate_text(100 + length, length, lang), lang)
        for lang in SYLLABLES
        for length in (6, 100, 200_000)
    ]
    cases.append((generate_text(99, 50, "cc").upper().replace(" ", "!! 42 "), "cc"))
    predictions = predict_languages(spark, [text for text, _ in cases], dictionaries)
    assert [
        (lang, margin > 0.05, rejected) for lang, margin, rejected in predictions
    ] == [(lang, True, False) for _, lang in cases]


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    ((lang, _, _),) = predict_languages(
        spark,
        [f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 60_000, 'bb')}"],
        dictionaries,
    )
    assert lang == "bb"


def test_non_alphabetic_text_is_undetermined_and_unknown_script_is_rejected(
    spark, dictionaries
):
    assert sorted(dictionaries) == sorted(SYLLABLES)
    texts = [None, "", " \n", "12 + 34 = €46 🙂", "これは知らない言葉です"]
    predictions = predict_languages(spark, texts, dictionaries)
    assert predictions == [*[("und", 0.0, True)] * 4, ("aa", 0.0, True)]


def test_filter_preserves_columns_and_duplicate_rows(spark, dictionaries):
    rows = [
        (1, generate_text(50)),
        (1, generate_text(50)),
        (None, generate_text(51)),
        (2, "?"),
        (3, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = drop_unidentified(docs_df, dictionaries)
    assert (result_df.columns, collect_sorted_rows(result_df, "doc_id")) == (
        docs_df.columns,
        [(None,), (1,), (1,)],
    )


def test_rejection_with_one_or_no_dictionaries(spark, dictionaries):
    texts = [generate_text(60), generate_text(61, lang="cc"), "1"]
    predictions = predict_languages(spark, texts, {"aa": dictionaries["aa"]})
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        ("aa", False),
        ("aa", True),
        ("und", True),
    ]
    assert predict_languages(spark, texts, {}) == [
        ("und", 0.0, False),
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_dictionaries_are_bounded_and_independent_of_duplicates_and_partitioning(spark):
    docs_df = documents(spark, TRAINING_ROWS)
    skewed_df = docs_df.union(documents(spark, TRAINING_ROWS[:1] * 200)).repartition(
        5, F.rand(1)
    )
    baseline, skewed = (
        train_dictionaries(df, sample_docs=8, dictionary_bytes=2000)
        for df in (docs_df, skewed_df)
    )
    assert baseline == skewed
    assert {len(content) for content in baseline.values()} == {2000}
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(docs_df, sample_docs=8, max_languages=2)
