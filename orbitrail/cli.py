"""The ``orbitrail`` command: one subcommand per production job, and a way to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orbitrail.catalog import get_named_queries
from orbitrail.functions.utc import BATCH_S
from orbitrail.operators.envelopes import messages_to_feed
from orbitrail.plans.archive.upkeep import compact_archive
from orbitrail.plans.intake.publish import publish_polls
from orbitrail.plans.intake.salvage import republish, salvage_positions
from orbitrail.plans.serving.expiry import expire_positions
from orbitrail.plans.serving.tables import ensure_table, select_servable_rows
from orbitrail.plans.statistics.daily import update_daily_stats
from orbitrail.schemas import DAILY_STATS, OBSERVERS, POLLS, POSITIONS
from orbitrail.session import build_session
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.locations import open_table, open_topic
from orbitrail.sources.service import REQUESTS, poll_service
from orbitrail.sources.topic import StartPosition
from orbitrail.sources.workspace import checkpointed
from orbitrail.streaming.batches import Progress
from orbitrail.streaming.ingest import start_ingest
from orbitrail.streaming.jobs import LiveJob
from orbitrail.streaming.windows import WindowedQuery

_TOPIC_HELP = "a folder, or kafka://host:port/topic"
_TABLE_HELP = "a folder, or cassandra://catalog.keyspace.table"
_ARCHIVE_HELP = "the folder of the hourly archive"
_POLLS_HELP = "the poll log, as Parquet"


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the serving tables that are missing, and add the columns that existing ones lack."""
    for location, definition in (
        (args.positions, POSITIONS),
        (args.daily_stats, DAILY_STATS),
    ):
        print(location, ensure_table(open_table(spark, location, definition)))


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask the position service once for each request, log the polls and publish the replies."""
    requests = spark.read.schema(REQUESTS).parquet(args.requests)
    polls = checkpointed(
        poll_service(
            requests, spark.read.schema(OBSERVERS).parquet(args.observers), args.url
        )
    )
    polls.write.parquet(args.polls, mode="append")
    print(publish_polls(polls, open_topic(spark, args.topic)))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the replies in a poll log to the topic."""
    print(
        publish_polls(
            spark.read.schema(POLLS).parquet(args.polls), open_topic(spark, args.topic)
        )
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the archive and the positions table."""
    stream = start_ingest(
        open_topic(spark, args.topic),
        HourlyArchive(spark, args.archive),
        open_table(spark, args.positions, POSITIONS),
        _progress_from_args(args),
        args.start,
        lost_ranges=CommitFolder(spark, args.lost_ranges) if args.lost_ranges else None,
    )
    _await_stream(stream, args)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the live jobs on the topic."""
    if args.job == LiveJob.ORBIT_ALERTS and not args.daily_stats:
        raise SystemExit(f"{args.job} needs --daily-stats")
    statistics = (
        open_table(spark, args.daily_stats, DAILY_STATS) if args.daily_stats else None
    )
    feed = messages_to_feed(
        open_topic(spark, args.topic).stream(args.start, args.checkpoint)
    )
    _await_stream(
        args.job.start(feed, args.output, _progress_from_args(args), statistics), args
    )


def daily_stats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute daily statistics from the archive and upsert them."""
    print(
        update_daily_stats(
            _read_archive_days(spark, args),
            open_table(spark, args.daily_stats, DAILY_STATS),
        )
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the archived positions into a positions table that has lost or missed rows."""
    open_table(spark, args.positions, POSITIONS).upsert(
        select_servable_rows(_read_archive_days(spark, args))
    )


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old rows out of a positions table kept in a folder, and print the folders that may now be deleted."""
    table = ParquetTable(spark, args.positions, POSITIONS)
    archive = HourlyArchive(spark, args.archive)
    print(
        *expire_positions(
            table, archive, datetime.fromisoformat(args.before)
        ).unused_folders,
        sep="\n",
    )


def salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the positions that ingest lost to damaged messages, and publish them for replay."""
    messages = FolderTopic(spark, args.messages).read()
    republish(salvage_positions(messages), messages, open_topic(spark, args.topic))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the archive to a new folder, in few files and without repeated rows."""
    compact_archive(
        _read_archive_days(spark, args), HourlyArchive(spark, args.target)
    ).show(truncate=False)


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each day of serving tables kept in folders into one part, and print the folders that may now expire."""
    for location, definition in (
        (args.positions, POSITIONS),
        (args.daily_stats, DAILY_STATS),
    ):
        print(*ParquetTable(spark, location, definition).consolidate(), sep="\n")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a capture, and write its result or show the first rows."""
    result = get_named_queries()[args.name](spark, args.capture)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _progress_from_args(args: argparse.Namespace) -> Progress:
    stops = args.until_caught_up or args.end_of_input
    return Progress(args.checkpoint, trigger_s=None if stops else args.trigger_seconds)


def _await_stream(
    stream: StreamingQuery | WindowedQuery, args: argparse.Namespace
) -> None:
    stream.awaitTermination()
    if args.end_of_input and isinstance(stream, WindowedQuery):
        stream.end_input()


def _read_archive_days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    archive = HourlyArchive(spark, args.archive)
    if not args.days:
        return archive.read()
    first, last = (datetime.combine(day, time.min) for day in args.days)
    return archive.read_period(first, last + timedelta(days=1))


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--topic", required=True, help=_TOPIC_HELP)
    options.add_argument(
        "--checkpoint",
        required=True,
        help="a folder of this job's own, to record its progress in",
    )
    options.add_argument(
        "--trigger-seconds",
        type=int,
        default=BATCH_S,
        help="between batches (default %(default)s)",
    )
    options.add_argument(
        "--until-caught-up",
        action="store_true",
        help="process what is there, then stop",
    )
    options.add_argument(
        "--end-of-input",
        action="store_true",
        help="the same, and close the last 30-second batch",
    )
    options.add_argument(
        "--start",
        type=StartPosition,
        choices=list(StartPosition),
        default=StartPosition.LATEST,
        help="where to begin without recorded progress (default %(default)s)",
    )


def _add_archive_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
    options.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="read only these UTC days",
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line. Each subcommand's ``run`` takes a session and the parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="orbitrail", description="Satellite position telemetry on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, **required: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
        )
        options.set_defaults(run=run)
        for name, meaning in required.items():
            options.add_argument(
                "--" + name.replace("_", "-"), required=True, help=meaning
            )
        return options

    command(setup, positions=_TABLE_HELP, daily_stats=_TABLE_HELP)
    command(consolidate, positions="a folder", daily_stats="a folder")
    command(
        poll,
        requests=f"what to ask for, as Parquet with {', '.join(REQUESTS.names)}",
        observers="the ground sites, as Parquet",
        url="the service's address, with {column} and $ENVIRONMENT_VARIABLE placeholders",
        polls=_POLLS_HELP,
        topic=_TOPIC_HELP,
    )
    command(
        expire,
        positions="a folder",
        archive=_ARCHIVE_HELP,
        before="a UTC time, such as 2025-01-04T12:00",
    )
    command(salvage, messages="a folder of the topic's messages", topic=_TOPIC_HELP)
    command(publish, polls=_POLLS_HELP, topic=_TOPIC_HELP)

    options = command(ingest, archive=_ARCHIVE_HELP, positions=_TABLE_HELP)
    options.add_argument(
        "--lost-ranges",
        help="a folder in which to report offsets that the topic has lost",
    )
    _add_stream_options(options)

    options = command(watch, output="the folder that the job keeps current")
    options.add_argument("job", type=LiveJob, choices=list(LiveJob))
    options.add_argument(
        "--daily-stats",
        help=f"for the altitude ranges of {LiveJob.ORBIT_ALERTS}: {_TABLE_HELP}",
    )
    _add_stream_options(options)

    _add_archive_options(command(daily_stats, daily_stats=_TABLE_HELP))
    _add_archive_options(command(restore, positions=_TABLE_HELP))
    _add_archive_options(command(compact, target="a folder that does not exist yet"))

    options = command(query, capture="a folder that holds each table as <name>.parquet")
    options.add_argument(
        "name",
        choices=list(get_named_queries()),
        metavar="NAME",
        help="see the list command",
    )
    options.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one subcommand, in the given session or in a new one."""
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name:30} {_get_doc_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orbitrail").setLevel(logging.INFO)
    args.run(spark or build_session(f"orbitrail-{args.command}"), args)
