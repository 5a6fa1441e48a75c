"""Reports on the poll log: ground speed per response, API credits used or wasted, and outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import elapsed_s, ground_km
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import slice_hot_keys
from orbitrail.plans.intake.publish import HTTP_OK
from orbitrail.sources.capture import read_table

# The position service's daily API call quota per poller.
DAILY_CREDITS = 1000
HTTP_RATE_LIMITED = 429


def _remaining_credits(used: Column) -> Column:
    return (DAILY_CREDITS - used.cast("long")).alias("remaining_credits")


def measure_first_pairs(polls: DataFrame) -> DataFrame:
    """Compute ground distance and speed between each response's first two positions, plus remaining credits.

    Positions are taken in response order. The speed is 0 if the elapsed time is zero or negative.
    """
    first, second = F.col("first"), F.col("second")
    elapsed = F.col("elapsed_s")
    return (
        polls.where(
            (F.col("http_status") == HTTP_OK) & (F.array_size("positions") >= 2)
        )
        .withColumns({"first": F.get("positions", 0), "second": F.get("positions", 1)})
        .withColumns(
            {
                "distance_km": ground_km(first, second),
                "elapsed_s": elapsed_s(first, second),
            }
        )
        .select(
            "poll_id",
            "satid",
            "distance_km",
            "elapsed_s",
            F.when(elapsed <= 0, 0.0)
            .otherwise(F.col("distance_km") / elapsed)
            .alias("ground_speed_km_s"),
            _remaining_credits(F.col("info.transactionscount")),
        )
    )


def summarize_credit_usage(polls: DataFrame) -> DataFrame:
    """Return the poll count, credits used and remaining, and quota exhaustion time per poller and UTC day."""
    credits_used = F.col("info.transactionscount")
    return polls.groupBy("poller_id", F.col("polled_at").cast("date").alias("day")).agg(
        F.count("*").alias("polls"),
        F.max(credits_used).alias("credits_used"),
        _remaining_credits(F.max(credits_used)),
        F.min(F.when(credits_used >= DAILY_CREDITS, F.col("polled_at"))).alias(
            "exhausted_at"
        ),
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each poller's runs of consecutive polls that returned no positions, and when the poller recovered."""
    status = F.col("http_status")
    succeeded = F.coalesce(
        (status == HTTP_OK) & (F.array_size("positions.timestamp") > 0), F.lit(False)
    )
    keys = ["poller_id"]
    order_by = ["polled_at", "poll_id"]
    runs = RunSpec(
        keys,
        order_by,
        alike=["good"],
        measures={
            "rate_limited": Measure(
                F.sum, status.eqNullSafe(HTTP_RATE_LIMITED).cast("int")
            ),
            "unanswered": Measure(F.sum, status.isNull().cast("int")),
        },
    ).find(
        slice_hot_keys(
            polls.select(*keys, *order_by, status, succeeded.alias("good")),
            keys,
            order_by,
        )
    )
    return runs.where(~F.col("first.good")).select(
        F.col("first.poll_id").alias("first_poll_id"),
        "poller_id",
        F.col("first.polled_at").alias("started_at"),
        F.col("last.polled_at").alias("ended_at"),
        F.col("size").alias("failed_polls"),
        "rate_limited",
        "unanswered",
        F.col("after.polled_at").alias("recovered_at"),
    )


def summarize_poll_overlap(polls: DataFrame) -> DataFrame:
    """Count the responses and satellite timestamps received per poller and UTC day, and how many were new.

    A satellite's timestamp is new only for the earliest poll that returns it, across all pollers.
    A response with no new timestamps counts as a wasted credit.
    """
    timestamps = F.array_distinct(F.filter("positions.timestamp", lambda ts: ts > 0))
    responses = (
        polls.where(F.col("http_status") == HTTP_OK)
        .select(
            "satid",
            F.struct("polled_at", "poll_id", "poller_id").alias("poll"),
            timestamps.alias("seconds"),
        )
        .where(F.array_size("seconds") > 0)
    )
    poller_day = ["poll.poller_id", F.col("poll.polled_at").cast("date").alias("day")]
    received_counts = responses.groupBy(*poller_day).agg(
        F.count("*").alias("replies"), F.sum(F.array_size("seconds")).alias("seconds")
    )
    first_seen_counts = (
        responses.select("satid", "poll", F.explode("seconds").alias("second"))
        .groupBy("second", "satid")
        .agg(F.min("poll").alias("poll"))
        .groupBy(*poller_day)
        .agg(
            F.count("*").alias("new_seconds"),
            F.count_distinct("poll.poll_id").alias("useful_replies"),
        )
    )
    return received_counts.join(first_seen_counts, ["poller_id", "day"], "left").select(
        *received_counts.columns,
        F.zeroifnull("new_seconds").alias("new_seconds"),
        (F.col("replies") - F.zeroifnull("useful_replies")).alias("wasted_credits"),
    )


def ground_speed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ground distance and speed between the first two positions of every response."""
    return measure_first_pairs(read_table(spark, data_dir, "poll_log"))


def remaining_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily credits used and remaining for each poller."""
    return summarize_credit_usage(read_table(spark, data_dir, "poll_log"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a poller received no positions."""
    return find_outages(read_table(spark, data_dir, "poll_log"))


def poller_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credits that each poller spends on timestamps already fetched by an earlier poll."""
    return summarize_poll_overlap(read_table(spark, data_dir, "poll_log"))
