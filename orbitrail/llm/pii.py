"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orbitrail.llm.disguises import PREFILTERS, deobfuscate
from orbitrail.llm.domains import TOP_LEVEL_DOMAINS
from orbitrail.llm.texts import to_bytes_list, map_texts
from orbitrail.schemas import BIGINT, BOOLEAN, STRING, struct_of

PII_KINDS = ("email", "ip", "card", "phone")

SPANS_SCHEMA = ArrayType(
    struct_of(kind=STRING, start=BIGINT, end=BIGINT, disguised=BOOLEAN)
)

# These patterns run in linear time on any input: emails are anchored at the @, and IPs at their first digit.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]")

# Unobfuscated PII always contains a digit or an @.
_PLAIN_PREFILTER = r"[0-9@]"


class Span(NamedTuple):
    """A PII match: its kind, its code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii_spans(text: Column | str) -> Column:
    """Return a :class:`Span` for each PII match in the full text, sorted by start, ``PII_KINDS`` order, then end.

    Plain spans are the leftmost non-overlapping matches of each kind that pass validation: octets of at most 255
    for an IP address, 14 to 19 digits and the Luhn check for a card, 10 to 15 digits for a phone number.
    The text is then deobfuscated and scanned again, and new matches are added with their source offsets.
    Spans of different kinds may overlap. Null or empty text has no spans. Each row is scanned independently.

    Because they also occur in prose, " at ", " AT " and " @ " are treated as an at sign only if a top-level domain
    follows within ten labels. " at " also requires an obfuscated dot before the TLD, and is ignored in phrases like
    "at the dot in" and "at noon . It". Bracketed forms accept any alphabetic suffix.
    """
    return map_texts(lambda: _find_spans_in_batch, SPANS_SCHEMA, text)


def redact(text: Column | str) -> Column:
    """Replace each span from :func:`detect_pii_spans` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the placeholder of the first span.
    """

    def redact_batch(texts: pa.BinaryArray) -> list[str | None]:
        texts_with_spans = zip(to_bytes_list(texts), _find_spans_in_batch(texts))
        return [
            _mask_spans(source.decode(), spans) if spans else None
            for source, spans in texts_with_spans
        ]

    return F.coalesce(map_texts(lambda: redact_batch, STRING, text), text)


def find_spans(
    text: str, prefilter_hits: tuple[bool, ...] = (True,) * len(PREFILTERS)
) -> list[Span]:
    """Return the PII spans in a single string. See :func:`detect_pii_spans` for the matching rules."""
    spans = [Span(*match, False) for match in _match_identifiers(text)]
    deobfuscated, to_source_span = deobfuscate(text, prefilter_hits)
    if deobfuscated is not text:
        for kind, start, end in _match_identifiers(deobfuscated):
            # Deobfuscation is heuristic, so require a plausible TLD to limit false positives.
            if kind != "email" or _has_plausible_tld(deobfuscated[start:end]):
                spans.append(Span(kind, *to_source_span(start, end), True))
        spans = _drop_covered_spans(spans)
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_spans_in_batch(texts: pa.BinaryArray) -> list[list[Span]]:
    """Prefilter the batch with vectorized regexes, then scan only the candidate texts in Python."""
    texts = texts.cast(pa.large_string())
    hits = np.stack(
        [
            pc.match_substring_regex(texts, pattern)
            for pattern in (_PLAIN_PREFILTER, *PREFILTERS)
        ],
        axis=1,
    )
    return [
        find_spans(text.as_py(), flags[1:]) if any(flags) else []
        for text, flags in zip(texts, hits.tolist())
    ]


def _match_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else start + 1
    for match in _IP.finditer(text):
        if all(
            len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for digits in match[0].split(".")
        ):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _NON_DIGITS.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_NON_DIGITS.sub("", match[0])) <= 15:
            yield "phone", *match.span()


def _has_plausible_tld(email: str) -> bool:
    return email[-2:].isalpha() or email.rpartition(".")[2].lower() in TOP_LEVEL_DOMAINS


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    """Drop obfuscated spans contained in another span of the same kind. Plain spans are always kept."""
    filtered_spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.disguised)):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            filtered_spans.append(span)
        max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return filtered_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
