"""Recover the positions that ingest drops when messages are truncated, array-wrapped or incorrectly typed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions import json_text
from orbitrail.functions.json_cut import repair_truncated_object
from orbitrail.operators.envelopes import (
    MESSAGE_ORDER,
    encode_envelope,
    message_text,
    position_member,
    with_envelope,
)
from orbitrail.operators.projections import with_computed_once
from orbitrail.schemas import (
    BIGINT,
    FIX_FIELDS,
    INT,
    COORDINATE_COLUMNS,
    STRING,
    struct_of,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.topic import FolderTopic, Topic
from orbitrail.sources.workspace import checkpointed, new_workspace

# Timestamps in this range are interpreted as epoch milliseconds.
EPOCH_MILLIS_RANGE = (10**12, 2**31 * 1000 - 1)

_BIGINT_FIX_SCHEMA = struct_of(**{**FIX_FIELDS, "timestamp": BIGINT})
_STRING_INFO_SCHEMA = struct_of(info=struct_of(satname=STRING, satid=STRING))


def salvage_positions(messages: DataFrame) -> DataFrame:
    """Return the positions that have a satellite ID and timestamp only after repair.

    The ``repairs`` column lists the repairs applied to each position:

    - ``cut``: a truncated object is closed, keeping its complete fields and positions.
    - ``wrapped``: an array containing exactly one object is unwrapped.
    - ``satid``: a string of 1 to 18 digits is cast to a number.
    - ``millis``: a timestamp in milliseconds is truncated to seconds.

    All other values are decoded as in ingest, except that a non-string ``satname`` becomes null.
    """
    text = message_text()
    timestamp = F.col("position.timestamp")
    quoted_satid = json_text.parse_strict(text, _STRING_INFO_SCHEMA)["info"]["satid"]
    has_name = (
        json_text.parse_strict(json_text.mask_strings(text), _STRING_INFO_SCHEMA)[
            "info"
        ]["satname"]
        == ""
    )
    parsed = with_envelope(
        _repair_messages(_find_repair_candidates(messages)), _BIGINT_FIX_SCHEMA
    ).select(
        "message_id",
        "mend",
        F.when(has_name, F.col("envelope.info.satname")).alias("satname"),
        F.col("envelope.info.satid").alias("plain_satid"),
        F.when(
            quoted_satid.rlike(r"\A[0-9]{1,18}\z"), quoted_satid.try_cast(BIGINT)
        ).alias("quoted_satid"),
        "envelope.positions",
    )
    is_quoted = F.col("plain_satid").isNull()
    is_millis = timestamp.between(*EPOCH_MILLIS_RANGE)
    timestamp_s = (
        F.when(is_millis, F.floor(timestamp / 1000)).otherwise(timestamp).try_cast(INT)
    )
    return (
        checkpointed(parsed)
        .select("*", F.posexplode("positions").alias("position_index", "position"))
        .select(
            *MESSAGE_ORDER,
            "satname",
            F.coalesce("plain_satid", "quoted_satid").alias("satid"),
            *map(position_member, COORDINATE_COLUMNS),
            timestamp_s.alias("timestamp"),
            position_member("eclipsed"),
            F.concat_ws(
                ",", "mend", F.when(is_quoted, "satid"), F.when(is_millis, "millis")
            ).alias("repairs"),
        )
        .where(
            F.col("satid").isNotNull()
            & F.col("timestamp").isNotNull()
            & (F.col("repairs") != "")
        )
    )


def republish(positions: DataFrame, messages: DataFrame, topic: Topic) -> None:
    """Publish recovered positions as valid envelopes, keeping each source message's ID and arrival time."""
    indexed_fix = F.struct("position_index", F.struct(*FIX_FIELDS).alias("fix"))
    value = encode_envelope(
        info=F.struct("satname", "satid"), positions=F.col("fixes.fix")
    )
    envelopes = positions.groupBy("message_id", "satname", "satid")
    envelopes = envelopes.agg(F.sort_array(F.collect_list(indexed_fix)).alias("fixes"))
    arrivals = messages.select("message_id", "arrived_at")
    topic.publish(
        envelopes.join(arrivals, "message_id").select(
            "message_id", "arrived_at", value.alias("value")
        )
    )


def _find_repair_candidates(messages: DataFrame) -> DataFrame:
    """Select the few messages that may be repairable, parsing each once. ``readable`` flags those that parsed."""

    def is_millis(position: Column) -> Column:
        return position["timestamp"].between(*EPOCH_MILLIS_RANGE)

    is_candidate = F.col("envelope.info.satid").isNull() | F.exists(
        "envelope.positions", is_millis
    )
    parsed = with_envelope(
        messages.select("message_id", "value"), struct_of(timestamp=BIGINT)
    )
    flagged = with_computed_once(
        parsed, {"is_suspect": is_candidate, "readable": F.col("envelope").isNotNull()}
    )
    return flagged.where("is_suspect").select("message_id", "value", "readable")


def _repair_messages(candidates: DataFrame) -> DataFrame:
    """Repair each ``value`` into a JSON object where possible, and record the repair type in ``mend``."""
    text = message_text()
    is_parseable = F.col("readable")
    repair_type = F.when(
        ~is_parseable,
        F.when(json_text.starts_with_open_brace(text), "cut").otherwise("wrapped"),
    )
    # Only strip the brackets here. Parsing later verifies that they contained exactly one object.
    unwrapped = F.regexp_extract(text, r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z", 1)
    closed_object = repair_truncated_object(F.when(repair_type == "cut", text))
    value = (
        F.when(is_parseable, text)
        .when(repair_type == "cut", closed_object)
        .otherwise(unwrapped)
    )
    return candidates.select(
        "message_id", repair_type.alias("mend"), value.cast("binary").alias("value")
    )


def message_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover positions from truncated, wrapped or mistyped messages and publish them to a new topic for replay."""
    messages = read_table(spark, data_dir, "topic_messages")
    positions = salvage_positions(messages)
    republish(
        positions, messages, FolderTopic(spark, new_workspace(spark, "salvaged-topic"))
    )
    return positions
