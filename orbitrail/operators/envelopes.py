"""Decoding, flattening and encoding of the JSON envelope ``{"info": {...}, "positions": [...]}``.

Decoding never fails. A field that has the wrong type or overflows its column becomes null without
affecting other fields, and text that is not exactly one JSON object yields a null envelope. A
non-string name is converted to JSON text, using Spark's whitespace and number formatting.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orbitrail.functions import json_text
from orbitrail.schemas import (
    FEED,
    FIX,
    FIX_FIELDS,
    INFO,
    COORDINATE_COLUMNS,
    STRING,
    struct_of,
)

# Tie-breaker columns for message rows with the same timestamp.
MESSAGE_ORDER = ["message_id", "position_index"]

# Allows counting positions without parsing any of their fields.
EMPTY_POSITION_SCHEMA = struct_of()

# Columns that sort feed rows in arrival order.
ARRIVAL_ORDER = ["arrived_at", "fix_id", "position_index"]


def message_text() -> Column:
    """Cast the message's ``value`` to a string."""
    return F.col("value").cast("string")


def with_envelope(messages: DataFrame, position_schema: StructType = FIX) -> DataFrame:
    """Add ``envelope``, a struct of ``info``, ``positions`` and ``error``; null if the message cannot be parsed.

    ``position_schema`` selects the fields to read from each position. A valid message is parsed once, with a
    sentinel appended to detect trailing content. Only invalid messages fall back to the slower, lenient parser.
    """
    text = message_text()
    sentinel = json_text.end_sentinel(text)
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(',{"error":'), sentinel, F.lit("}]}")
    )
    envelope_type = struct_of(
        info=INFO, error=STRING, positions=ArrayType(position_schema)
    )
    wrapped_type = struct_of(values=ArrayType(envelope_type), flaw=STRING)
    parsed = F.col("_parsed")
    is_valid = parsed["flaw"].isNull() & (
        F.get(parsed["values"], 1)["error"] == sentinel
    )
    envelope = F.when(is_valid, F.get(parsed["values"], 0)).otherwise(
        _parse_envelope_leniently(text, position_schema)
    )
    return (
        messages.withColumn(
            "_parsed",
            json_text.parse_strict(
                wrapped, wrapped_type, columnNameOfCorruptRecord="flaw"
            ),
        )
        .withColumn("envelope", envelope)
        .drop("_parsed")
    )


def _parse_envelope_leniently(text: Column, position_schema: StructType) -> Column:
    """Parse each position separately, so that a non-object element does not null the entire array.

    Positions have no string fields, so strings are masked to keep embedded JSON from being parsed as a position.
    """
    header = json_text.parse_strict(text, struct_of(info=INFO, error=STRING))
    elements = json_text.parse_strict(
        json_text.mask_strings(text), struct_of(positions=ArrayType(STRING))
    )["positions"]
    positions = F.transform(
        elements, lambda element: json_text.parse_strict(element, position_schema)
    )
    is_json_object = json_text.starts_with_open_brace(text) & json_text.is_json(text)
    return F.when(is_json_object, header.withField("positions", positions))


def header_columns() -> list[Column]:
    """Extract ``satname``, ``satid``, ``transactionscount`` and ``position_count`` from ``envelope``."""
    info = [F.col("envelope.info")[name].alias(name) for name in INFO.names]
    return [*info, F.array_size("envelope.positions").alias("position_count")]


def position_member(name: str) -> Column:
    """Extract a field from the decoded ``position`` struct. A coordinate that overflows a double becomes null."""
    value = F.col("position")[name]
    return (
        F.when(F.abs(value) < math.inf, value) if name in COORDINATE_COLUMNS else value
    ).alias(name)


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Explode each message's ``value`` into one row per position, with the satellite from ``info``.

    ``position_index`` is zero-based. A message without positions yields one row with a null index.
    """
    metadata = messages.drop("value").columns
    return (
        with_envelope(messages)
        .select(
            *metadata,
            "envelope.info",
            F.posexplode_outer("envelope.positions").alias("position_index", "position")
        )
        .select(
            *metadata,
            "position_index",
            "info.satname",
            "info.satid",
            *map(position_member, FIX_FIELDS)
        )
    )


def select_positions(unpacked: DataFrame) -> DataFrame:
    """Select the position rows from :func:`unpack_messages`, including ``message_id`` and ``arrived_at``."""
    positions = unpacked.where(F.col("position_index").isNotNull())
    return positions.select(
        *MESSAGE_ORDER, "arrived_at", "satname", "satid", *FIX_FIELDS
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten topic messages into one row per position.

    Empty messages are dropped after the explode: with a plain explode the optimizer would add a filter
    before it that parses every message again.
    """
    return select_positions(unpack_messages(messages))


def messages_to_feed(messages: DataFrame) -> DataFrame:
    """Convert messages to the streaming jobs' feed. ``fix_id`` is the message ID, paired with ``position_index``."""
    positions = unpack_messages(messages).where(F.col("position_index").isNotNull())
    return positions.withColumnRenamed("message_id", "fix_id").select(
        *FEED.names, "position_index", "topic_partition"
    )


def with_position_index(feed: DataFrame) -> DataFrame:
    """Add ``position_index`` for ``ARRIVAL_ORDER`` if missing. It is 0 for feeds with a unique ``fix_id`` per row."""
    return (
        feed
        if "position_index" in feed.columns
        else feed.withColumn("position_index", F.lit(0))
    )


def encode_envelope(**fields: Column) -> Column:
    """Serialize the given fields to a JSON object as UTF-8 bytes, omitting null fields."""
    envelope = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(envelope, {"ignoreNullFields": "true"}).cast("binary")
