"""Repair truncated JSON objects. This needs a UDF because built-in functions and regexes cannot track nesting."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitrail.schemas import STRING

_STRING_PREFIX = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_TRUNCATED_STRING = rf"{_STRING_PREFIX}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?\Z"
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_SCALAR = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_TRUNCATED_SCALAR = (
    rf"(?:-|{_INTEGER}(?:\.|(?:\.[0-9]++)?[eE][+-]?)|t|tr|tru|f|fa|fal|fals|n|nu|nul)\Z"
)

# Only the final token may be truncated.
_TOKEN = re.compile(
    rf'[ \t\r\n]*+(?:(?P<string>{_STRING_PREFIX}"|{_TRUNCATED_STRING})|(?P<scalar>{_TRUNCATED_SCALAR}|{_SCALAR})|(?P<sign>.))',
    re.S,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}


def closed_object(text: str) -> str | None:
    """Repair a truncated JSON object by dropping the incomplete suffix and closing the open brackets.

    Keeps everything through the last complete top-level member or element of a top-level member's array.
    Returns ``None`` if the text is already complete or is not a prefix of a valid JSON object.
    """
    bracket_stack = []
    expected_types = {"{"}
    is_key = False
    repair_point = None
    token = None
    while token := _TOKEN.match(text, token.end() if token else 0):
        token_type = token["sign"] or token.lastgroup
        if token_type not in expected_types:
            return None
        if token_type in ("{", "[", ","):
            bracket_stack += {"{": "}", "[": "]", ",": ""}[token_type]
            is_key = bracket_stack[-1] == "}"
            expected_types = ({"string"} if is_key else _VALUE_START_TOKENS) | (
                {bracket_stack[-1]} if token_type != "," else set()
            )
        elif token_type == ":":
            expected_types = _VALUE_START_TOKENS
            is_key = False
        elif token_type == "string" and is_key:
            expected_types = {":"}
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            expected_types = {",", bracket_stack[-1]} if bracket_stack else set()
            is_complete = token_type in ("}", "]") or token.end() < len(text)
            if is_complete and bracket_stack in (["}"], ["}", "]"]):
                repair_point = token.end(), "".join(reversed(bracket_stack))
    if not bracket_stack:
        return None
    return text[: repair_point[0]] + repair_point[1] if repair_point else "{}"


def repair_truncated_object(text: Column) -> Column:
    """Apply :func:`closed_object` to a column as a pandas UDF, preserving nulls."""

    @F.pandas_udf(STRING)
    def repair_batch(texts: pd.Series) -> pd.Series:
        return texts.map(closed_object, na_action="ignore")

    return repair_batch(text)
