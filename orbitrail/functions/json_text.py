"""Strict JSON parsing and validation.

By default, Spark's parser accepts single quotes and NaN, and ignores trailing content after the
first value. These helpers enforce the JSON standard.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\r\n"

# Possessive quantifiers prevent backtracking, so matching takes linear time on any input.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?![\d.eE+-])"
_MEMBER_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_UP_TO_NEXT_NUMBER = rf'\G(?<before>(?:[^"\d-]++|"{_STRING_BODY}")*+){_NUMBER}'


def parse_strict(text: Column, schema: DataType | str, **options: str) -> Column:
    """Parse JSON with ``from_json``, with its non-standard syntax extensions disabled."""
    return F.from_json(text, schema, {**_STRICT_OPTIONS, **options})


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or contains only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(rf"\A[{_WHITESPACE}]*+\z")


def starts_with_open_brace(text: Column) -> Column:
    """Check whether the first non-whitespace character is an opening brace."""
    return text.rlike(rf"\A[{_WHITESPACE}]*+\{{")


def end_sentinel(text: Column) -> Column:
    """Return a numeric sentinel to append to the text to verify that the parser consumed all of it.

    The sentinel is a hash of the text, so the text itself cannot spoof it.
    """
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value with no trailing content."""
    values = parse_strict(
        F.concat(F.lit("["), text, F.lit(","), end_sentinel(text), F.lit("]")),
        "array<string>",
    )
    return F.get(values, 1).eqNullSafe(end_sentinel(text))


def mask_strings(text: Column) -> Column:
    """Replace each string value in valid JSON with an empty string, leaving keys unchanged."""
    return F.regexp_replace(text, _MEMBER_NAME_OR_STRING, "$1$2$3")


def mask_numbers(text: Column) -> Column:
    """Replace each well-formed number outside strings with 0. Accepts any text and does not affect JSON validity."""
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, "${before}0")


def masked_json_type(masked_value: Column) -> Column:
    """Infer the JSON type of a field parsed as a string from JSON whose strings and numbers are masked."""
    return (
        F.when(masked_value.isNull(), "null")
        .when(masked_value == "", "string")
        .when(masked_value == "0", "number")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.startswith("["), "array")
        .otherwise("boolean")
    )
