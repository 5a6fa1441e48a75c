"""Shared helpers for Parquet outputs."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitrail.schemas import DOUBLE
from orbitrail.session import setting


def writer_for(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for double columns.

    Measurements rarely repeat, and attempting to dictionary-encode them adds about 20% to the write time.
    """
    double_cols = (field.name for field in df.schema if field.dataType == DOUBLE)
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_cols}
    )


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower AQE's minimum partition size so that small writes to many directories use many tasks.

    Creating a file has a fixed overhead regardless of its size.
    """
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB"
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, for reading outputs that have no files."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)
