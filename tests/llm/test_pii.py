"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitrail.llm.disguises import RewrittenText
from orbitrail.llm.domains import TOP_LEVEL_DOMAINS
from orbitrail.llm.pii import PII_KINDS, find_spans, detect_pii_spans, redact
from tests.llm.corpus import documents, generate_text
from tests.rows import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@@..+- ()_%é🙂\n０", "a", "b.c", "0", "1", "25", "256", "0001"]
FRAGMENTS += ["1.2.", "555 0100", "4111 1111", "11111111"]

OBFUSCATED_PII = [
    ("email", "jane [at] mail [dot] example [dot] com"),
    ("email", "jane(AT)example(DOT)org"),
    ("email", "jane dot doe at example dot net"),
    ("email", "jane AT example.com"),
    ("email", "jane @ example . com"),
    ("email", "jane at firm dot it"),
    ("email", "jane AT firm DOT ai"),
    ("email", "jane @ firm.pl"),
    ("email", "jane at a dot in dot firm dot photography"),
    ("email", "jane_AT_example_DOT_com"),
    ("email", "jane&#64;example&#46;com"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jаnе@еxаmple.cоm"),
    ("email", "ﬁona\u200b@\u200bexample.com"),
    ("email", "jane ［ａｔ］ example ［ｄｏｔ］ com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 one-one-one-ONE"),
    ("card", "４１１１\u00a01111‑1111\u20091111"),
    ("phone", "plus one two zero two, five five five, oh one four three"),
    ("phone", "+49 drei null fünf fünf fünf null eins vier drei"),
    ("phone", "＋１ (202) 555–0143"),
]
PII_FREE_TEXTS = [
    "look at the dot product",
    "look at the dot in the corner",
    "we met at noon . It rained",
    "scores = rows @ weights.transpose()",
    "it is available at example.com or at the desk",
    "we met at one, plus two friends, at three. Dot came at four",
    "un, deux, trois: version 1.2.3 (at last)",
    "Он сказал: «сорок» — и ушёл. Ｆｉｎ",
    "x [at] 1 [dot] 2",
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return (
            kind == "email"
            or (kind == "ip" and all(int(octet) <= 255 for octet in match.split(".")))
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def find_spans_with_spark(spark, texts):
    spans_df = documents(spark, enumerate(texts)).withColumn(
        "spans", detect_pii_spans("text")
    )
    return [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(spans_df, "doc_id", "spans")
    ]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_plain_spans_are_valid_leftmost_matches(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


def test_detects_obfuscated_pii_at_source_offsets(spark):
    noisy_prefix = "🙂 ﬂat\u200b [dot] nine nine lives: "
    texts = [
        f"{prefix}{obfuscated}; thanks"
        for prefix in ("", noisy_prefix)
        for _, obfuscated in OBFUSCATED_PII
    ]
    assert find_spans_with_spark(spark, texts) == [
        [(kind, start, start + len(obfuscated), True)]
        for start in (0, len(noisy_prefix))
        for kind, obfuscated in OBFUSCATED_PII
    ]


@pytest.mark.parametrize(
    "form",
    [
        "jane at firm dot {}",
        "jane at firm . {}",
        "jane AT firm DOT {}",
        "jane @ firm.{}",
    ],
)
def test_detects_obfuscated_email_with_any_top_level_domain(form):
    for text in map(form.format, TOP_LEVEL_DOMAINS):
        assert find_spans(f"{text} will answer") == [("email", 0, len(text), True)]


def test_clean_null_and_empty_texts_have_no_spans(spark):
    texts = [*PII_FREE_TEXTS, None, "", generate_text(0, 2000)]
    assert find_spans_with_spark(spark, texts) == [[]] * len(texts)


def test_keeps_plain_spans_inside_longer_obfuscated_spans():
    assert find_spans("jane dot doe@example.com and ０ 192.0.2.1") == [
        ("email", 0, 24, True),
        ("email", 9, 24, False),
        ("ip", 31, 40, False),
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "1.", "a@", "+1", " ", "one ", "a at ", "a dot ", "(", "\u200b"],
)
def test_adversarial_input_is_fully_scanned_in_linear_time(unit):
    text = f"{unit * 200_000}; jane@example.com"
    start_time = time.process_time()
    assert find_spans(text)[-1] == ("email", len(text) - 16, len(text), False)
    assert time.process_time() - start_time < 30


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    texts = [
        "to jane [at] example [dot] com, é +4111 1111 1111 103 from 192.0.2.1.",
        "nothing",
        "",
        None,
    ]
    redacted_df = documents(spark, enumerate(texts)).withColumn("text", redact("text"))
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        "to [EMAIL], é [PHONE] from [IP].",
        *texts[1:],
    ]


def test_rewritten_text_maps_characters_to_source_spans():
    rewritten = RewrittenText(
        "abcdefgh", [(0, 1, ""), (1, 2, "XYZ"), (3, 4, ""), (4, 6, "Q"), (6, 8, "GH")]
    )
    assert rewritten.text == "XYZcQGH"
    assert [rewritten.source_span(offset, offset + 1) for offset in range(6)] == [
        *[(1, 2)] * 3,
        (2, 3),
        (4, 6),
        (6, 7),
    ]
