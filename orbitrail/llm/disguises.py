"""Transducers that deobfuscate identifiers while tracking character offsets in the source text.

A transducer takes a text and yields edits, each a source span and its replacement. Transducers run in sequence,
and a span of the output is mapped back to the source through each of them in reverse order.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

from orbitrail.llm.domains import TOP_LEVEL_DOMAINS

Edit = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјӏорԛѕԝху", "acdehijlopqswxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικορυν", "aikopuv", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·•。｡", "."),
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
} | {"oh": "0"}

# Common words that are treated as digits only when adjacent to other digit words.
_AMBIGUOUS_DIGIT_WORDS = {"un", "uno", "oh"}

# Top-level domains that are also common words: "look at the dot in the corner", "we met at noon . It rained".
_COMMON_WORD_TLD = "as|at|by|do|here|how|in|is|it|my|no|now|so|to|you"

_DIGIT_WORD_ALTERNATION = "|".join(DIGIT_WORDS)
_DIGIT_WORD = re.compile(rf"\b(?:{_DIGIT_WORD_ALTERNATION})\b", re.IGNORECASE)
_SPELLED_DIGITS = re.compile(
    rf"\b(?:(?:{_DIGIT_WORD_ALTERNATION})\b(?:[ ,-]{{1,3}}(?:{_DIGIT_WORD_ALTERNATION})\b)*+|(?P<plus>plus ?)(?=[0-9]|(?:{_DIGIT_WORD_ALTERNATION})\b))",
    re.IGNORECASE,
)


def _obfuscated_symbol_pattern(word: str, symbol: str) -> str:
    """Build a regex for forms of a symbol that do not occur in prose, such as "[at]" or a character reference."""
    bracketed = rf" {{0,3}}[\[({{<] ?(?i:{word}|{re.escape(symbol)}) ?[\])}}>] {{0,3}}"
    return rf"{bracketed}| ?[_-]{word.upper()}[_-] ?| [_-]{word}[_-] |&#0*{ord(symbol)};|&#x{ord(symbol):x};"


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation of ``words``, grouped by first letter so that fewer branches are tried."""
    groups = groupby(sorted(words), key=lambda word: word[0])
    return "|".join(
        f"{first}(?:{'|'.join(word[1:] for word in group)})" for first, group in groups
    )


_DOT = rf"(?:{_obfuscated_symbol_pattern('dot', '.')}| (?i:dot) | \. )"
_DOMAIN_LABEL = r"[A-Za-z0-9-]{1,63}+"
_TLD = rf"(?i:{_build_alternation(TOP_LEVEL_DOMAINS)})\b"
_PROSE_FALSE_POSITIVE = (
    rf"(?:(?:the|a|this|that|each|every) dot (?:{_COMMON_WORD_TLD})|{_DOMAIN_LABEL} \. (?:{_COMMON_WORD_TLD.title()}))"
    rf"(?![\w-]|{_DOT}|\.\w)"
)
# Treat a bare "at" as prose unless the following domain is also obfuscated and ends in a top-level domain.
_BARE_AT = rf" (?i:at) (?!{_PROSE_FALSE_POSITIVE})(?={_DOMAIN_LABEL}(?:(?:{_DOT}|\.){_DOMAIN_LABEL}){{0,8}}{_DOT}{_TLD})"
_UPPERCASE_OR_SPACED_AT = (
    rf" (?:AT|@) (?=(?:{_DOMAIN_LABEL}(?:{_DOT}|\.)){{1,9}}{_TLD})"
)
_OBFUSCATED_SYMBOLS = re.compile(
    rf"(?<=[A-Za-z0-9])(?:(?P<at>{_obfuscated_symbol_pattern('at', '@')}|%40|{_BARE_AT}|{_UPPERCASE_OR_SPACED_AT})|{_DOT})(?=[A-Za-z0-9])"
)
_DOMAIN_PREFIX = re.compile(rf"[A-Za-z][0-9]*+(?:{_DOT}|\.)\Z")
_DIGIT_CONTINUATION = re.compile(
    rf"(?:{_DOT}|[ ().-]*+)(?:[0-9]|(?i:{_DIGIT_WORD_ALTERNATION})\b)"
)

# One RE2 prefilter per transducer, which matches every text that the transducer would edit.
# Accented Latin letters are not homoglyphs, so they do not trigger the prefilter.
_UNICODE_PREFILTER = r"[^\x00-\x7f\x{c0}-\x{131}\x{134}-\x{17e}]"
_UNAMBIGUOUS_DIGIT_WORD = "|".join(
    word for word in DIGIT_WORDS if word not in _AMBIGUOUS_DIGIT_WORDS
)
_DIGITS_PREFILTER = rf"(?i)\b(?:(?:{_UNAMBIGUOUS_DIGIT_WORD})\b|(?:{_DIGIT_WORD_ALTERNATION}|plus)[ ,-]*(?:{_DIGIT_WORD_ALTERNATION})\b|plus ?[0-9])"
_SYMBOLS_PREFILTER = r"(?i:[\[({<] ?(?:at|@|\.) ?[\])}>]|[ \[({<_-]dot[ \])}>_-]|[_-]at[_-])| AT | [@.] |&#|%40"


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Normalise homoglyphs, Unicode digits and full-width or styled forms to ASCII, and drop invisible characters."""
    replacements = {
        char: folded
        for char in set(text)
        if not char.isascii() and (folded := _normalise_char(char)).isascii()
    }
    if not replacements:
        return
    # Only replacements that change the length shift offsets, so the text between two of them is a single edit.
    table = str.maketrans(replacements)
    length_changing = [
        char for char, folded in replacements.items() if len(folded) != 1
    ]
    prev_end = 0
    for match in re.finditer("|".join([*length_changing, r"\Z"]), text):
        yield prev_end, match.start(), text[prev_end : match.start()].translate(table)
        yield *match.span(), match[0].translate(table)
        prev_end = match.end()


def _normalise_char(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    return HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits ("plus four four" to "+44"), skipping domain suffixes as in "firm dot one"."""
    last_run_end = 0
    for run in _SPELLED_DIGITS.finditer(text):
        if run["plus"]:
            yield *run.span(), "+"
        elif run[0].lower() not in _AMBIGUOUS_DIGIT_WORDS and not _is_domain_suffix(
            run, last_run_end
        ):
            prev_end = run.start()
            for word in _DIGIT_WORD.finditer(text, *run.span()):
                yield prev_end, word.start(), ""
                yield *word.span(), DIGIT_WORDS.get(word[0].lower(), word[0])
                prev_end = word.end()
        last_run_end = run.end()


def _is_domain_suffix(run: re.Match, last_run_end: int) -> bool:
    if run[0].lower() not in TOP_LEVEL_DOMAINS or _DIGIT_CONTINUATION.match(
        run.string, run.end()
    ):
        return False
    return bool(_DOMAIN_PREFIX.search(run.string, last_run_end, run.start()))


def restore_signs(text: str) -> Iterator[Edit]:
    """Restore obfuscated "@" and "." symbols, so that "name [at] host dot org" becomes "name@host.org"."""
    for match in _OBFUSCATED_SYMBOLS.finditer(text):
        yield *match.span(), "@" if match["at"] else "."


TRANSDUCERS = (fold_homoglyphs, read_spelled_digits, restore_signs)
PREFILTERS = (_UNICODE_PREFILTER, _DIGITS_PREFILTER, _SYMBOLS_PREFILTER)


class RewrittenText:
    """A text with a transducer's edits applied, and an offset mapping back to the source.

    Length-preserving edits map character by character. Other edits map each character to their whole source span.
    """

    def __init__(self, source: str, edits: Iterable[Edit]):
        parts, prev_end, length = [], 0, 0
        # Start and end offsets of each replacement in the new text, followed by its offsets in the source.
        self._edits = [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            parts += source[prev_end:start], replacement
            length += start - prev_end + len(replacement)
            self._edits.append((length - len(replacement), length, start, end))
            prev_end = end
        self.text = "".join([*parts, source[prev_end:]])
        self.changed = bool(parts)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that covers ``self.text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        new_start, new_end, start, end = self._edits[
            bisect_right(self._edits, offset, key=lambda edit: edit[0]) - 1
        ]
        if offset < new_end and new_end - new_start != end - start:
            return start, end
        return end + offset - new_end, end + offset - new_end + 1


def deobfuscate(
    text: str, prefilter_hits: Iterable[bool]
) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Apply all transducers, and return the resulting text and a function that maps its spans back to the source.

    ``prefilter_hits`` flags the ``PREFILTERS`` the source matches. Other transducers are skipped until the text changes.
    """
    rewrites = []
    for transducer, has_hit in zip(TRANSDUCERS, prefilter_hits, strict=True):
        if (has_hit or rewrites) and (
            rewrite := RewrittenText(text, transducer(text))
        ).changed:
            rewrites.append(rewrite)
            text = rewrite.text

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end

    return text, to_source_span
