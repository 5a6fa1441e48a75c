"""Resolve location strings from the command line or configuration to topics and serving tables."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from orbitrail.schemas import TableDefinition
from orbitrail.sources.cassandra import CassandraTable
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.sources.topic import FolderTopic, KafkaTopic, Topic

_KAFKA = "kafka://"
_CASSANDRA = "cassandra://"


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/topic[?option=value]`` as a Kafka topic, or anything else as a directory."""
    if not location.startswith(_KAFKA):
        return FolderTopic(spark, location)
    _, servers, path, query, _ = urlsplit(location)
    topic_name = path.strip("/")
    if not (servers and topic_name):
        raise ValueError(f"expected {_KAFKA}host:port/topic")
    return KafkaTopic(spark, servers, topic_name, dict(parse_qsl(query)))


def open_table(
    spark: SparkSession, location: str, definition: TableDefinition
) -> ServingTable:
    """``cassandra://catalog.keyspace.table`` names a Cassandra table; anything else is a folder."""
    if not location.startswith(_CASSANDRA):
        return ParquetTable(spark, location, definition)
    table_name = location.removeprefix(_CASSANDRA)
    if table_name.count(".") != 2:
        raise ValueError(f"expected {_CASSANDRA}catalog.keyspace.table, got {location}")
    return CassandraTable(spark, table_name, definition)
