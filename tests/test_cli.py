"""End-to-end CLI tests, from polling to daily statistics."""

import json

import pytest

from orbitrail.catalog import get_named_queries
from orbitrail.cli import build_parser, main
from orbitrail.schemas import DAILY_STATS, MESSAGES, OBSERVERS, POSITIONS
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.service import REQUESTS
from orbitrail.sources.topic import FolderTopic
from orbitrail.streaming.jobs import LiveJob
from tests.comparison import assert_same_rows, run_named_sql
from tests.rows import (
    DAY,
    NEW_YEAR,
    envelope,
    fix,
    make_df,
    make_message,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_jobs_run_end_to_end_from_poll_log_to_daily_stats(
    spark, run, small_capture, tmp_path
):
    run("setup --positions ~/positions --daily-stats ~/stats")
    run(f"publish --polls {small_capture}/poll_log.parquet --topic ~/topic")
    output_options = "--archive ~/archive --positions ~/positions"
    run(
        f"ingest --topic ~/topic {output_options} --checkpoint ~/progress --start earliest --end-of-input"
    )
    stats_table = ParquetTable(spark, f"{tmp_path}/stats", DAILY_STATS)
    run(
        "daily-stats --archive ~/archive --daily-stats ~/stats --days 2025-01-06 2025-01-06"
    )
    assert {str(day) for (day,) in collect_sorted_rows(stats_table.read(), "day")} == {
        "2025-01-06"
    }
    run("daily-stats --archive ~/archive --daily-stats ~/stats")
    run("consolidate --positions ~/positions --daily-stats ~/stats")
    assert (
        len(stats_table.folder.version().parts)
        == stats_table.read().select("day").distinct().count()
    )
    assert_same_rows(
        stats_table.read().toArrow(),
        run_named_sql("polls_to_daily_stats", small_capture),
    )

    run("compact --archive ~/archive --target ~/compacted")
    run("restore --archive ~/compacted --positions ~/restored")
    serving_table, restored_table = (
        ParquetTable(spark, f"{tmp_path}/{name}", POSITIONS)
        for name in ("positions", "restored")
    )
    assert HourlyArchive(spark, f"{tmp_path}/compacted").exists()
    assert collect_sorted_rows(
        restored_table.read(), *POSITIONS.key
    ) == collect_sorted_rows(serving_table.read(), *POSITIONS.key)

    recent_keys = collect_sorted_rows(
        serving_table.read().where(f"timestamp >= {NEW_YEAR + 5 * DAY + 60}"),
        *POSITIONS.key,
    )
    run("expire --positions ~/positions --archive ~/archive --before 2025-01-06T00:01")
    assert (
        recent_keys
        == collect_sorted_rows(serving_table.read(), *POSITIONS.key)
        != collect_sorted_rows(restored_table.read(), *POSITIONS.key)
    )


def test_streaming_job_reads_directly_from_topic(spark, run, tmp_path):
    messages = [
        make_message(
            satid, NEW_YEAR, envelope([fix(satid, NEW_YEAR, altitude=400.0 + satid)])
        )
        for satid in (1, 2)
    ]
    FolderTopic(spark, f"{tmp_path}/topic").publish(make_df(spark, MESSAGES, messages))
    options = "--topic ~/topic --output ~/alerts --checkpoint ~/progress --start earliest --until-caught-up"
    run(f"watch proximity-alerts {options}")
    alerts_df = LiveJob.PROXIMITY_ALERTS.read(spark, f"{tmp_path}/alerts")
    assert collect_sorted_rows(alerts_df, "satid_a", "satid_b", "distance_km") == [
        (1, 2, 1.0)
    ]
    with pytest.raises(SystemExit, match="needs --daily-stats"):
        run(f"watch orbit-alerts {options}")


def test_poll_responses_are_logged_and_published(spark, run, tmp_path):
    # Stub the service with a file containing a synthetic response.
    (tmp_path / "reply-1").write_text(json.dumps(envelope([fix(1, NEW_YEAR)])))
    request_rows = [
        {"poller_id": 1, "observer_id": 1, "satid": satid, "seconds_asked": 1}
        for satid in (1, 2)
    ]
    make_df(spark, REQUESTS, request_rows).write.parquet(f"{tmp_path}/requests")
    make_df(spark, OBSERVERS, [{"observer_id": 1}]).write.parquet(f"{tmp_path}/sites")
    run(
        "poll --requests ~/requests --observers ~/sites --url file://~/reply-{satid} --polls ~/polls --topic ~/topic"
    )
    polls_df = spark.read.parquet(f"{tmp_path}/polls")
    assert collect_sorted_rows(polls_df, "satid", "http_status") == [
        (1, 200),
        (2, None),
    ]
    published_df = FolderTopic(spark, f"{tmp_path}/topic").read()
    assert collect_sorted_rows(published_df, "message_id") == collect_sorted_rows(
        polls_df.where("satid = 1"), "poll_id"
    )


def test_query_command_writes_named_query_result(spark, run, small_capture, tmp_path):
    run(f"query remaining_quota --capture {small_capture} --output ~/result")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        run_named_sql("remaining_quota", small_capture),
    )


def test_list_command_prints_every_named_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_ingest_defaults_to_latest_offset_and_thirty_second_trigger():
    args = build_parser().parse_args(
        "ingest --topic t --archive a --positions p --checkpoint c".split()
    )
    assert (args.start, args.trigger_seconds, args.until_caught_up) == (
        "latest",
        30,
        False,
    )
