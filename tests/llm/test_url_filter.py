"""Tests for URL rules and the language models that classify unmatched URLs. All URLs are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbitrail.llm.queries import URL_RULES
from orbitrail.llm.url_filter import (
    BLOCK,
    BROADCAST_GRAMS,
    CALIBRATION_FOLDS,
    Rule,
    fit_url_model,
    classify_urls,
)
from orbitrail.schemas import BOOLEAN, STRING, struct_of
from tests.llm.corpus import PAGES, generate_text, table, with_clashing_columns
from tests.rows import collect_sorted_rows

LABELLED_URLS = struct_of(url=STRING, rejected=BOOLEAN)

PARTS_AND_RULES = {
    "https://WWW.Example.NET/en/a?x=/b#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://a.net": ("a.net", "", None),
    "http://a.net?q=/en/": ("a.net", "", None),
    "http://internet/": ("internet", "/", None),
    "http://a.net:80/": ("a.net:80", "/", None),
    "ftp://É.ORG/fr/x\ny#://b.net/": ("É.org", "/fr/x\ny", "org/fr/"),
    "://b.example.com/de/": ("b.example.com", "/de/", "example.com/de/"),
    "example.com/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://long.example/"
    + "ab🙂" * 50_000: ("long.example", "/" + "ab🙂" * 50_000, None),
}


def make_url(seed, rejected):
    words = generate_text(seed, 3, "bb" if rejected else "aa").split()
    return "https://{}.example/{}-{}".format(*words)


def witten_bell_log_probability(examples, url, max_order, min_gain, min_count):
    """Compute a URL's mean log-probability directly from the n-gram counts of the training examples."""
    padded = ["\x02" * max_order + text + "\x03" for text in (url, *examples)]
    positions = [
        (text, end) for text in padded[1:] for end in range(max_order, len(text))
    ]
    ngram_counts = Counter(
        text[end - order : end + 1]
        for text, end in positions
        for order in range(max_order + 1)
    )

    def count_next_chars(context):
        return Counter(
            {
                ngram[-1]: count
                for ngram, count in ngram_counts.items()
                if ngram[:-1] == context
            }
        )

    def is_informative(context):
        counts = count_next_chars(context)
        backoff_counts = count_next_chars(context[1:])
        gain = sum(
            n
            * math.log(
                n / counts.total() / (backoff_counts[char] / backoff_counts.total())
            )
            for char, n in counts.items()
        )
        return counts and (not context or gain >= min_gain * (len(backoff_counts) - 1))

    total = 0.0
    for end in range(max_order, len(padded[0])):
        probability = 1 / 256
        for context in filter(
            is_informative,
            (padded[0][end - order : end] for order in range(max_order + 1)),
        ):
            weight = count_next_chars(context).total() + len(count_next_chars(context))
            retained_counts = Counter(
                {
                    char: n
                    for char, n in count_next_chars(context).items()
                    if n >= min_count
                }
            )
            probability = (
                retained_counts[padded[0][end]]
                + (weight - retained_counts.total()) * probability
            ) / weight
        total += math.log(probability)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, either_size):
    rows = [
        *enumerate(PARTS_AND_RULES),
        (0, next(iter(PARTS_AND_RULES))),
        (None, "http://x.net/"),
    ]
    results = classify_urls(
        with_clashing_columns(table(spark, PAGES, rows)), URL_RULES
    ).collect()
    expected = [
        (page_id, *PARTS_AND_RULES.get(url, ("x.net", "/", "net/")))
        for page_id, url in rows
    ]
    assert Counter(
        (row.page_id, row.host, row.path, row.rule) for row in results
    ) == Counter(expected)
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    for row in results:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


@pytest.mark.parametrize("options", [(3, 0.0, 1), (3, 1.0, 1), (2, 0.5, 2)])
def test_score_is_difference_of_witten_bell_log_probabilities(
    spark, either_size, options
):
    accepted = ["abab/é🙂ab", "abba"]
    rejected = ["bcbcbc/abc"]
    labelled_rows = [
        *((url, False) for url in accepted * 2),
        (rejected[0], True),
        (None, True),
        ("unlabelled", None),
    ]
    model = fit_url_model(table(spark, LABELLED_URLS, labelled_rows), *options)
    urls = ["", "abab", "bcbc/", "zz", "é🙂ab"]
    scored_df = model.with_score(table(spark, LABELLED_URLS, [(url,) for url in urls]))
    expected = [
        witten_bell_log_probability(rejected, url, *options)
        - witten_bell_log_probability(accepted, url, *options)
        for url in urls
    ]
    assert [
        score for _, score in collect_sorted_rows(scored_df, "url", "score")
    ] == pytest.approx(expected)


def test_final_model_includes_calibration_holdout_urls(spark, either_size):
    accepted, rejected = (
        [make_url(seed, label) for seed in range(20)] for label in (False, True)
    )
    labelled_df = table(
        spark, LABELLED_URLS, [(url, url in rejected) for url in accepted + rejected]
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    assert labelled_df.select("rejected", is_held_out).distinct().count() == 4

    urls = [accepted[0], rejected[0], make_url(99, True)]
    options = (3, 1.0, 2)
    result_df = classify_urls(
        table(spark, PAGES, enumerate(urls)), [], fit_url_model(labelled_df, *options)
    )
    expected = [
        witten_bell_log_probability(rejected, url, *options)
        - witten_bell_log_probability(accepted, url, *options)
        for url in urls
    ]
    assert [
        score for _, score in collect_sorted_rows(result_df, "page_id", "score")
    ] == pytest.approx(expected)


def test_model_too_large_to_broadcast_keeps_rarest_ngrams(spark):
    accepted = "abba"
    rejected = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=140_000)
    )
    model = fit_url_model(
        table(spark, LABELLED_URLS, [(accepted, False), (rejected, True)]), 5, 0.0, 1
    )
    url = rejected[:3]
    (result,) = classify_urls(table(spark, PAGES, [(1, url)]), [], model).collect()
    expected = witten_bell_log_probability(
        [rejected], url, 5, 0.0, 1
    ) - witten_bell_log_probability([accepted], url, 5, 0.0, 1)
    assert result.score == pytest.approx(expected)
    assert model.grams.count() > BROADCAST_GRAMS


def test_join_and_broadcast_scoring_produce_same_scores(spark, request):
    model = fit_url_model(
        table(
            spark,
            LABELLED_URLS,
            [(make_url(seed, seed % 2), seed % 2 == 1) for seed in range(300)],
        )
    )
    urls = [
        *PARTS_AND_RULES,
        "\x02a\x03 ",
        *(make_url(seed, seed % 2) for seed in range(280, 320)),
    ]
    pages_df = with_clashing_columns(table(spark, PAGES, [*enumerate(urls)] * 2))
    broadcast_df = model.with_score(pages_df)
    request.getfixturevalue("as_if_large")
    joined_df = model.with_score(pages_df)
    assert sorted(joined_df.columns) == sorted(broadcast_df.columns)
    expected = [
        pytest.approx(row, abs=1e-9)
        for row in collect_sorted_rows(broadcast_df, "page_id", "score")
    ]
    assert collect_sorted_rows(joined_df, "page_id", "score") == expected


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark, either_size):
    rng = random.Random(0)
    # With 10% label noise, the calibrated confidence should not be much above 0.9.
    noisy_rows = [
        (make_url(seed, seed % 2), (seed % 2 == 1) != (rng.random() < 0.1))
        for seed in range(3000)
    ]
    model = fit_url_model(table(spark, LABELLED_URLS, noisy_rows))

    pages_df = table(
        spark, PAGES, [(seed, make_url(seed, seed % 2)) for seed in range(5000, 5400)]
    )
    results = classify_urls(pages_df, [], model).collect()
    assert sum(
        (row.verdict == "block") == row.page_id % 2 for row in results
    ) >= 0.98 * len(results)
    assert sum(
        row.block_probability for row in results if row.page_id % 2
    ) / 200 == pytest.approx(0.9, abs=0.05)


def test_only_rules_block_when_a_training_class_is_missing(spark, either_size):
    pages_df = table(spark, PAGES, [(1, "http://a.net/"), (2, "http://a.nets/")])
    result_df = classify_urls(pages_df, [Rule(BLOCK, "net", "/")])
    assert collect_sorted_rows(
        result_df, "page_id", "verdict", "block_probability"
    ) == [(1, "block", 0.5), (2, "allow", 0.5)]
