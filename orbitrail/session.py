"""Spark session configuration tuned for the jobs. These settings do not affect results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long strings or tracks would otherwise be sent to each Python worker in 64 MB Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Recording the Python call site of every column expression slows each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile a job's generated code once and reuse it across micro-batches and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams run for months, so Spark should clean up unreferenced intermediate checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "orbitrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which the jobs use as a proxy for cluster size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Use only for settings that do not affect results."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If another thread had already applied the same override, that thread restores the setting.
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)
