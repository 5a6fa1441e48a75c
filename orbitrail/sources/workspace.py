"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept there outlives any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orbitrail.session import is_local, setting
from orbitrail.sources.files import unique_path


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orbitrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return unique_path(f"{shared_folder(spark)}/{prefix}-")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, materializing it and truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block; lost partitions are recomputed.

    Compression is disabled because the data is read too few times to justify the cost.
    """
    with setting(
        rows.sparkSession, "spark.sql.inMemoryColumnarStorage.compressed", "false"
    ):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
