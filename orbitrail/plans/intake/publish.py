"""Publish envelopes to a topic, built from poll responses or from flat position rows for replay."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orbitrail.operators.envelopes import (
    EMPTY_POSITION_SCHEMA,
    encode_envelope,
    header_columns,
    message_text,
    with_envelope,
)
from orbitrail.schemas import FIX, INT, struct_of
from orbitrail.sources.capture import read_table
from orbitrail.sources.topic import FolderTopic, Topic
from orbitrail.sources.workspace import new_workspace

log = logging.getLogger(__name__)

HTTP_OK = 200


class PublishReport(NamedTuple):
    """Poll counts by outcome: published, failed (no HTTP 200 response), or empty (HTTP 200 without content)."""

    published: int
    failed: int
    empty: int


def publish_polls(polls: DataFrame, topic: Topic) -> PublishReport:
    """Publish every non-empty HTTP 200 response, including those with an error payload.

    Failed and empty polls are counted in the same pass and never fail the job.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    has_content = (
        F.col("info").isNotNull()
        | F.col("positions").isNotNull()
        | F.col("error_text").isNotNull()
    )
    observation = Observation()
    observed_polls = polls.observe(
        observation,
        F.count_if(is_http_ok & has_content).alias("published"),
        F.count_if(~is_http_ok).alias("failed"),
        F.count_if(is_http_ok & ~has_content).alias("empty"),
    )
    value = encode_envelope(
        info=F.col("info"), positions=F.col("positions"), error=F.col("error_text")
    )
    topic.publish(
        observed_polls.where(is_http_ok & has_content).select(
            F.col("poll_id").alias("message_id"),
            F.col("polled_at").alias("arrived_at"),
            value.alias("value"),
        )
    )
    report = PublishReport(**observation.get)
    log.info("published %d replies; %d polls failed and %d were empty", *report)
    return report


def feed_to_messages(feed: DataFrame) -> DataFrame:
    """Reconstruct a feed's source messages, one per satellite ID, name and arrival time.

    Positions are sorted by ``fix_id``, and the minimum ``fix_id`` becomes the ``message_id``.
    """
    indexed_fix = F.struct("fix_id", F.struct(*FIX.names).alias("fix"))
    value = encode_envelope(
        info=F.struct("satname", "satid"), positions=F.col("fixes.fix")
    )
    return (
        feed.groupBy("satid", "satname", "arrived_at")
        .agg(
            F.min("fix_id").alias("message_id"),
            F.sort_array(F.collect_list(indexed_fix)).alias("fixes"),
        )
        .select("message_id", "arrived_at", value.alias("value"))
    )


def publish_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the poll log to a new topic and return the messages read back from it."""
    topic = FolderTopic(spark, new_workspace(spark, "topic"))
    publish_polls(read_table(spark, data_dir, "poll_log"), topic)
    satname, satid, transactionscount, position_count = header_columns()
    return with_envelope(topic.read(), EMPTY_POSITION_SCHEMA).select(
        F.col("message_id").alias("poll_id"),
        message_text().alias("value"),
        satid,
        satname,
        transactionscount,
        F.col("envelope.error").alias("error_text"),
        position_count,
    )


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the feed as envelopes, write them to a replayable topic and to JSON Lines, and return them."""
    workspace = new_workspace(spark, "envelopes")
    topic = FolderTopic(spark, f"{workspace}/topic")
    topic.publish(feed_to_messages(read_table(spark, data_dir, "position_feed")))
    messages = topic.read()
    messages.select(message_text()).write.text(f"{workspace}/json_lines")

    satname, satid, _, position_count = header_columns()
    timestamps = F.col("envelope.positions.timestamp")
    return with_envelope(messages, struct_of(timestamp=INT)).select(
        F.col("message_id").alias("first_fix_id"),
        satid,
        satname,
        "arrived_at",
        message_text().alias("value"),
        position_count,
        F.element_at(timestamps, 1).alias("first_timestamp"),
        F.element_at(timestamps, -1).alias("last_timestamp"),
    )
