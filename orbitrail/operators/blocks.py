"""Bitmaps of the seconds in which a satellite was observed, one per time block.

When only time and a label matter, an entire response and its duplicates collapse to one row before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.functions.utc import period_number
from orbitrail.operators.points import POLL_INTERVAL_S, has_position_key
from orbitrail.operators.slices import SLICE, slice_by_day

# Half a poll interval fits into 64 bits, and no block crosses midnight.
BLOCK_S = POLL_INTERVAL_S // 2


def build_block_bitmaps(df: DataFrame, *labels: str) -> DataFrame:
    """Compute the ``seen`` bitmap, ``seconds`` count and timestamp range per satellite, block and ``labels``."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("timestamp") % BLOCK_S
    )
    return (
        df.where(has_position_key())
        .groupBy("satid", period_number("timestamp", BLOCK_S).alias("block"), *labels)
        .agg(
            F.bit_or(bit).alias("seen"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .withColumn("seconds", F.bit_count("seen"))
    )


def longest_gap_in_block() -> Column:
    """Return the maximum number of consecutive missing seconds between a block's first and last timestamp."""
    return F.length(F.array_max(F.split(F.btrim(F.bin("seen"), F.lit("0")), "1")))


def labelled_spans(df: DataFrame, label: str, label_agg: Column) -> DataFrame:
    """Group each satellite's seconds into spans with a single ``label``, sliced by day.

    Spans have ``first_ts``, ``last_ts`` and ``seconds``, and never overlap. A block with one label becomes one
    span. A block with several is exploded into single seconds, and ``label_agg`` resolves conflicting labels.
    """

    def make_span(first_ts: Column, last_ts: Column, seconds: Column) -> Column:
        return F.struct(
            first_ts.alias("first_ts"),
            last_ts.alias("last_ts"),
            seconds.alias("seconds"),
        )

    seen = F.filter(
        F.sequence("first_ts", "last_ts"),
        lambda second: F.bit_get("seen", second % BLOCK_S) == 1,
    )
    per_second = F.transform(seen, lambda second: make_span(second, second, F.lit(1)))
    per_block = F.array(
        make_span(F.col("first_ts"), F.col("last_ts"), F.col("seconds"))
    )
    return (
        slice_by_day(build_block_bitmaps(df, label), "first_ts")
        .repartition("satid", SLICE)
        .withColumn(
            "labels", F.count("*").over(Window.partitionBy("satid", SLICE, "block"))
        )
        .select(
            "satid",
            SLICE,
            label,
            F.inline(F.when(F.col("labels") > 1, per_second).otherwise(per_block)),
        )
        .groupBy("satid", SLICE, "first_ts", "last_ts", "seconds")
        .agg(label_agg.alias(label))
    )
