"""Reports on the raw topic: decoded messages, rejection reasons, schema drift and throughput."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions import json_text
from orbitrail.functions.utc import batch_start
from orbitrail.operators.envelopes import (
    EMPTY_POSITION_SCHEMA,
    flatten_messages,
    header_columns,
    message_text,
    with_envelope,
)
from orbitrail.operators.projections import with_computed_once
from orbitrail.schemas import INFO, POSITION
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import new_workspace

DECLARED_FIELDS = {
    "envelope": ["info", "positions"],
    "info": INFO.names,
    "position": POSITION.names,
}


def with_verdict(messages: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation check that each message fails, or ``ok``."""
    text, envelope = message_text(), F.col("envelope")
    verdict = (
        F.when(json_text.is_blank(text), "empty")
        .when(
            envelope.isNull(),
            F.when(json_text.is_json(text), "not_object").otherwise("malformed"),
        )
        .when(envelope["error"].isNotNull(), "error_reply")
        .when(
            F.coalesce(F.array_size(envelope["positions"]), F.lit(0)) == 0,
            "no_positions",
        )
        .when(envelope["info"]["satid"].isNull(), "no_satid")
        .otherwise("ok")
    )
    return (
        with_envelope(messages, EMPTY_POSITION_SCHEMA)
        .withColumn("verdict", verdict)
        .drop("envelope")
    )


def quarantine_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write each message with its verdict to ``route=accepted`` or ``route=quarantine`` under ``path``.

    A single write produces both partitions, so each message lands in exactly one. Returns the written rows.
    """
    route = F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
    routed = with_verdict(messages).withColumn("route", route)
    routed.write.parquet(path, partitionBy="route")
    return messages.sparkSession.read.schema(routed.schema).parquet(path)


def _seen_range_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def count_message_schemas(messages: DataFrame) -> DataFrame:
    """Count JSON object messages by schema (``shape``), with the first and last arrival time of each schema.

    Messages that differ only in their values share a schema. Masking numbers first deduplicates nearly
    all of a satellite's messages, so only the remaining distinct payloads are parsed.
    """
    text = F.col("text")
    shape = F.when(
        json_text.starts_with_open_brace(text) & json_text.is_json(text),
        json_text.mask_strings(text),
    )
    return (
        messages.withColumns(
            {"first_seen": F.col("arrived_at"), "last_seen": F.col("arrived_at")}
        )
        .groupBy(json_text.mask_numbers(message_text()).alias("text"))
        .agg(F.count("*").alias("copies"), *_seen_range_aggregates())
        .transform(with_computed_once, {"shape": shape})
        .where(F.col("shape").isNotNull())
        .groupBy("shape")
        .agg(F.sum("copies").alias("copies"), *_seen_range_aggregates())
    )


def count_fields(messages: DataFrame) -> DataFrame:
    """Count the fields observed in envelopes, their ``info`` and their positions, by name and JSON type.

    Fields are extracted once per distinct schema rather than once per message.
    """

    def parse_fields(scope: str, text: Column) -> Column:
        fields = json_text.parse_strict(text, "map<string, string>")
        return F.struct(F.lit(scope).alias("scope"), fields.alias("members"))

    envelope_fields = F.col("top.members")
    objects = F.concat(
        F.array(F.col("top"), parse_fields("info", envelope_fields["info"])),
        F.transform(
            F.coalesce(
                json_text.parse_strict(envelope_fields["positions"], "array<string>"),
                F.array(),
            ),
            lambda element: parse_fields("position", element),
        ),
    )
    field_key = ["scope", "member_name", "json_type"]
    declared = F.create_map(
        *(F.lit(part) for item in DECLARED_FIELDS.items() for part in item)
    )
    return (
        count_message_schemas(messages)
        .withColumns(
            {
                "shape_id": F.sha2("shape", 256),
                "top": parse_fields("envelope", F.col("shape")),
            }
        )
        .select("shape_id", "copies", "first_seen", "last_seen", F.inline(objects))
        .withColumn("member_name", F.explode(F.array_distinct(F.map_keys("members"))))
        .withColumn(
            "json_type",
            json_text.masked_json_type(F.col("members")[F.col("member_name")]),
        )
        .groupBy(*field_key, "shape_id", "copies")
        .agg(F.sum("copies").alias("occurrences"), *_seen_range_aggregates())
        .groupBy(*field_key)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("copies").alias("messages"),
            *_seen_range_aggregates()
        )
        .withColumn(
            "declared", F.array_contains(declared[F.col("scope")], F.col("member_name"))
        )
    )


def measure_batches(messages: DataFrame) -> DataFrame:
    """Count the messages, bytes, resent messages, position rows and satellites in each 30-second batch.

    Resent messages are identified by their SHA-256 hash to avoid shuffling payloads.
    """
    position_count = F.coalesce(F.array_size("envelope.positions"), F.lit(0))
    payload_counts = (
        with_envelope(messages, EMPTY_POSITION_SCHEMA)
        .groupBy(
            batch_start().alias("batch_start"),
            F.sha2("value", 256).alias("digest"),
            F.coalesce(F.length("value"), F.lit(0)).alias("bytes"),
            position_count.alias("rows"),
            F.when(position_count > 0, F.col("envelope.info.satid")).alias("satid"),
        )
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies")
    is_first_occurrence = (
        F.row_number().over(Window.partitionBy("digest").orderBy("batch_start")) == 1
    )
    resent_count = F.when(F.col("digest").isNull(), 0).otherwise(
        copies - is_first_occurrence.cast("int")
    )
    return (
        payload_counts.withColumn("resent", resent_count)
        .groupBy("batch_start")
        .agg(
            F.sum(copies).alias("messages"),
            F.sum(copies * F.col("bytes")).alias("total_bytes"),
            F.sum("resent").alias("resent_messages"),
            F.sum(copies * F.col("rows")).alias("position_rows"),
            F.count_distinct("satid").alias("satellites"),
        )
    )


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header fields of every raw message, with nulls where they cannot be parsed."""
    messages = read_table(spark, data_dir, "topic_messages")
    return with_envelope(messages, EMPTY_POSITION_SCHEMA).select(
        "message_id", *header_columns()
    )


def explode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per position on the topic, traceable to its source message."""
    return flatten_messages(read_table(spark, data_dir, "topic_messages")).drop(
        "arrived_at"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that ingest would silently drop, and return the verdict for every message."""
    messages = read_table(spark, data_dir, "topic_messages")
    routed = quarantine_messages(messages, new_workspace(spark, "message-quarantine"))
    byte_length = F.coalesce(F.length("value"), F.lit(0)).cast("long")
    return routed.select("message_id", "verdict", byte_length.alias("byte_length"))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in raw messages, and whether each field is in the declared schema."""
    return count_fields(read_table(spark, data_dir, "topic_messages"))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput per 30-second batch, for sizing the trigger interval and the cluster."""
    return measure_batches(read_table(spark, data_dir, "topic_messages"))
