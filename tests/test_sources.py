"""Tests for storage locations, session config, the shared directory, Kafka records and the position service."""

import json
import re
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from orbitrail.schemas import MESSAGES, OBSERVERS, POLLS, POSITIONS
from orbitrail.session import setting
from orbitrail.sources import files, service
from orbitrail.sources.cassandra import CassandraTable
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.locations import open_table, open_topic
from orbitrail.sources.topic import FolderTopic, StartPosition, messages_from_kafka
from orbitrail.sources.workspace import new_workspace, shared_folder
from tests.rows import (
    NEW_YEAR,
    read_parquet_bytes,
    envelope,
    fix,
    make_df,
    moment,
    collect_sorted_rows,
)


def test_uri_scheme_selects_storage_backend(spark):
    assert isinstance(open_topic(spark, "hdfs:///topics/positions"), FolderTopic)
    assert isinstance(
        open_table(spark, "hdfs:///tables/positions", POSITIONS), ParquetTable
    )
    assert isinstance(
        open_table(spark, "cassandra://live.fleet.positions", POSITIONS), CassandraTable
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")
    with pytest.raises(ValueError, match="catalog.keyspace.table"):
        open_table(spark, "cassandra://positions", POSITIONS)


def test_kafka_read_options_set_starting_offsets_and_tolerate_data_loss(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/positions?maxOffsetsPerTrigger=500"
    )
    assert topic.read_options(StartPosition.LATEST) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "500",
        "subscribe": "positions",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_kafka_records_convert_to_messages_with_unique_ids_and_utc_timestamps(spark):
    records_df = spark.range(6).select(
        (F.col("id") % 2).cast("int").alias("partition"),
        F.floor(F.col("id") / 2).alias("offset"),
        F.timestamp_millis(F.lit(NEW_YEAR * 1000 + 250)).alias("timestamp"),
        F.lit(b"{}").alias("value"),
    )
    messages_df = messages_from_kafka(records_df)
    assert messages_df.schema.toNullable() == MESSAGES
    assert messages_df.select("message_id").distinct().count() == 6
    assert set(collect_sorted_rows(messages_df, "arrived_at")) == {
        (moment(NEW_YEAR + 0.25),)
    }


def test_workspace_is_under_session_checkpoint_dir(spark):
    assert new_workspace(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_overridden_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    for key in ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"):
        with pytest.raises(OSError), setting(spark, key, "3"):
            assert spark.conf.get(key) == "3"
            raise OSError("made-up failure")
    assert spark.conf.getAll == original_conf


def test_commit_folder_compacts_writes_and_removes_only_files_written_by_same_instance(
    spark, tmp_path
):
    CommitFolder(spark, str(tmp_path)).append(spark.range(-1, 0), "earlier-run")
    previous_files = read_parquet_bytes(tmp_path)
    folder = CommitFolder(spark, str(tmp_path), merge_every=3)
    for batch_id in (0, 1, 1, 2):
        folder.append_once(spark.range(batch_id, batch_id + 1), f"load{batch_id}")
    folder.remove_own_retired()
    assert collect_sorted_rows(folder.read(spark.range(0).schema), "id") == [
        (-1,),
        (0,),
        (1,),
        (2,),
    ]
    assert [part.merged for part in folder.version().parts] == [True, False]
    assert [path.removeprefix("file:") for path in folder.unused_folders()] == [
        str(path.parent) for path in previous_files
    ]


def test_commit_listing_cost_is_constant_and_empty_commit_leaves_no_files(
    spark, tmp_path, monkeypatch
):
    entry_counts = []
    original_matching = files.matching

    def count_entries(spark, pattern):
        entry_counts[-1] += len(
            original_matching(spark, re.sub(r"[^/]*[*\[][^/]*", "*", pattern))
        )
        return original_matching(spark, pattern)

    monkeypatch.setattr(files, "matching", count_entries)
    monkeypatch.setattr(
        files, "last_matching", lambda *args: max(count_entries(*args), default=None)
    )
    folder = CommitFolder(spark, str(tmp_path))
    for batch_id in range(20):
        entry_counts.append(0)
        folder.append_once(spark.range(1, numPartitions=1), f"load{batch_id}")
    assert len(set(entry_counts[5:])) == 1

    entries_before = set(tmp_path.rglob("*"))
    folder.append_once(spark.range(0), "empty")
    assert set(tmp_path.rglob("*")) == entries_before


def test_polling_logs_every_request_regardless_of_response(spark, tmp_path):
    # Stub the service with local files. The responses are synthetic, and the third is deliberately malformed.
    responses = {
        1: json.dumps(envelope([fix(1, NEW_YEAR, satname="ALPHA")])),
        2: '{"error": "busy"}',
        3: "<html>",
    }
    for satid, body in responses.items():
        (tmp_path / f"{satid}-48.5-10").write_text(body)
    requests = [
        {"poller_id": 7, "observer_id": 8, "satid": satid, "seconds_asked": 10}
        for satid in (1, 1, 2, 3, 4)
    ]
    observers_df = make_df(
        spark,
        OBSERVERS,
        [{"observer_id": 8, "latitude": 48.5, "longitude": 2.0, "altitude_m": 0.0}],
    )

    url_template = tmp_path.as_uri() + "/{satid}-{latitude}-{seconds_asked}"
    polls_df = service.poll_service(
        make_df(spark, service.REQUESTS, requests), observers_df, url_template
    )
    assert polls_df.schema.toNullable() == POLLS
    assert collect_sorted_rows(
        polls_df,
        "satid",
        "http_status",
        "error_text",
        "info.satname",
        "positions.timestamp",
    ) == [
        (1, 200, None, "ALPHA", [NEW_YEAR]),
        (2, 200, "busy", None, None),
        (3, 200, None, None, None),
        (4, None, None, None, None),
    ]


def test_fetch_returns_status_code_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "made-up refusal", {}, None)

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.fetch("https://positions.invalid/1", timeout_s=1) == {
        "http_status": 429
    }
