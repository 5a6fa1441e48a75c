"""Cassandra serving tables, accessed through the Spark Cassandra connector's catalog.

The connector must be on the classpath and registered as a catalog, for example::

    spark.sql.catalog.cassandra=com.datastax.spark.connector.datasource.CassandraCatalog
    spark.sql.catalog.cassandra.spark.cassandra.connection.host=<host>

Configure credentials in the same Spark settings; this module does not handle them.
"""

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from orbitrail.functions.utc import HOUR_S, epoch_micros, from_epoch_micros
from orbitrail.schemas import DATETIME, TableDefinition

# Cassandra has no timezone-naive timestamp type, so UTC datetimes are stored as TimestampType.
_TIMESTAMP_TYPE = TimestampType()


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _columns_ddl(fields: Iterable[StructField]) -> str:
    columns = (
        (field.name, _TIMESTAMP_TYPE if field.dataType == DATETIME else field.dataType)
        for field in fields
    )
    return ", ".join(
        f"{_quote_identifier(name)} {data_type.simpleString()}"
        for name, data_type in columns
    )


class CassandraTable:
    """A :class:`~.keyed_table.ServingTable` backed by Cassandra, where every write is an upsert by primary key."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        definition: TableDefinition,
        replicas: int = 1,
    ):
        """``name`` is ``catalog.keyspace.table``; ``replicas`` applies only to a keyspace that is missing."""
        catalog, keyspace, table = name.split(".")
        self.spark = spark
        self.definition = definition
        self._keyspace = _quote_identifier(catalog, keyspace)
        self._name = _quote_identifier(catalog, keyspace, table)
        self._replicas = replicas

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._name)

    def creation_statements(self) -> list[str]:
        """Return the DDL for the keyspace and the table.

        The first key column is the partition key; the rest are clustering columns.
        """
        partition_key, *clustering_cols = self.definition.key
        clustering_order = ",".join(f"{name}.asc" for name in clustering_cols)
        return [
            f"CREATE DATABASE IF NOT EXISTS {self._keyspace}"
            f" WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '{self._replicas}')",
            f"CREATE TABLE IF NOT EXISTS {self._name} ({_columns_ddl(self.definition.schema)})"
            f" USING cassandra PARTITIONED BY ({_quote_identifier(partition_key)})"
            + (
                f" TBLPROPERTIES (clustering_key = '{clustering_order}')"
                if clustering_cols
                else ""
            ),
        ]

    def create(self) -> None:
        for statement in self.creation_statements():
            self.spark.sql(statement)

    def stored_schema(self) -> StructType:
        return self.read().schema

    def add_columns(self, fields: Sequence[StructField]) -> None:
        self.spark.sql(f"ALTER TABLE {self._name} ADD COLUMNS ({_columns_ddl(fields)})")

    def upsert(self, df: DataFrame, label: str = "upsert") -> None:
        datetime_cols = [
            field.name for field in df.schema if field.dataType == DATETIME
        ]
        converted_df = df.withColumns(
            {name: F.timestamp_micros(epoch_micros(name)) for name in datetime_cols}
        )
        converted_df.to(
            self.spark.table(self._name).schema.toNullable()
        ).write.insertInto(self._name)

    def has_applied(self, label: str) -> bool:
        """Always return False: labels are not stored in Cassandra, so a retried upsert is written again."""
        return False

    def revision(self) -> int:
        """Return the current epoch hour, since Cassandra cannot report whether a table has changed."""
        return int(time.time()) // HOUR_S

    def read(self) -> DataFrame:
        df = self.spark.table(self._name)
        timestamp_cols = [
            field.name for field in df.schema if field.dataType == _TIMESTAMP_TYPE
        ]
        return df.withColumns(
            {name: from_epoch_micros(F.unix_micros(name)) for name in timestamp_cols}
        )
