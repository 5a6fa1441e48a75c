"""Raw message topics, backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitrail.functions.utc import from_epoch_micros
from orbitrail.schemas import MESSAGES
from orbitrail.session import shuffle_partitions
from orbitrail.sources import files

# Each limit corresponds to roughly 500,000 positions.
PARTITION_BYTES = 16 << 20
MESSAGES_PER_FILE = 50_000

_KAFKA_PARTITION_BITS = 16


class StartPosition(StrEnum):
    """Where a job starts reading when it has no checkpoint yet."""

    LATEST = "latest"
    EARLIEST = "earliest"


class Topic(Protocol):
    """The interface for publishing messages and consuming them as a stream."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with ``message_id``, ``arrived_at`` and binary ``value`` columns."""

    def stream(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Return a streaming DataFrame of messages. ``start`` only applies to the first run with ``checkpoint``."""


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory tree, oldest first, reading about ``batch_bytes`` per micro-batch.

    Files that expire before they are read are skipped instead of failing the job.
    """
    files.make_folder(spark, path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(path)


class FolderTopic:
    """A :class:`Topic` backed by Parquet files.

    Each micro-batch reads about ``partition_bytes`` per shuffle partition, so a backlog is processed incrementally
    and a failure only retries one batch. Pass ``None`` to read all available data in one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_bytes: int | None = PARTITION_BYTES,
    ):
        self.spark = spark
        self.path = path
        self._partition_bytes = partition_bytes

    def publish(self, messages: DataFrame) -> None:
        """Publish messages atomically, as files that a stream reads in arrival order."""
        allocator = files.FolderAllocator(self.spark)
        staging_dir = allocator.new(f"{self.path}/_draft-")
        messages.to(MESSAGES).write.option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        ).parquet(staging_dir)
        paths = files.matching(self.spark, f"{staging_dir}/part-*")
        target_path = files.unique_path(f"{self.path}/published-")
        if len(paths) == 1:
            files.move(self.spark, paths[0], f"{target_path}.parquet")
        elif paths:
            ordered_df = (
                self.spark.read.schema(MESSAGES)
                .parquet(*paths)
                .repartitionByRange(len(paths), "arrived_at")
            )
            ordered_df.write.parquet(
                staging_dir := allocator.new(f"{self.path}/_draft-")
            )
            files.touch_in_order(
                self.spark, files.matching(self.spark, f"{staging_dir}/part-*")
            )
            files.move(self.spark, staging_dir, target_path)
        allocator.keep_newest(0)

    def read(self) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""
        return (
            self.spark.read.schema(MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream messages. ``LATEST`` skips the backlog by checkpointing its files without opening them."""
        marker_path = f"{checkpoint}/started"
        if start == StartPosition.LATEST and not files.exists(self.spark, marker_path):
            noop_writer = stream_folder(
                self.spark, self.path, MESSAGES
            ).writeStream.foreachBatch(lambda *_: None)
            noop_writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            ).awaitTermination()
        files.make_folder(self.spark, marker_path)
        batch_bytes = (
            self._partition_bytes
            and self._partition_bytes * shuffle_partitions(self.spark)
        )
        return stream_folder(self.spark, self.path, MESSAGES, batch_bytes)


class KafkaTopic:
    """A :class:`Topic` backed by Kafka. Requires the ``spark-sql-kafka`` package on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        """``options`` holds additional connector options, such as ``maxOffsetsPerTrigger``."""
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        """Publish messages without a key, so a high-volume satellite does not create a hot partition."""
        messages.select("value").write.save(
            format="kafka", **{"kafka.acks": "1", "topic": self.name, **self._options}
        )

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Return the source options. The defaults cap the batch size and tolerate records deleted by retention."""
        return {
            "subscribe": self.name,
            "startingOffsets": str(start),
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(
                MESSAGES_PER_FILE * shuffle_partitions(self.spark)
            ),
            **self._options,
        }

    def stream(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream messages. ``checkpoint`` is unused because the Kafka source checkpoints its own initial offsets."""
        return messages_from_kafka(
            self.spark.readStream.load(format="kafka", **self.read_options(start))
        )


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the offset and partition into a unique ``message_id``."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        from_epoch_micros(F.unix_micros("timestamp")).alias("arrived_at"),
        "value",
    )
