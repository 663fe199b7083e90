"""The command line: run a job or query, keep the whole pipeline going, or inspect a lake."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from sirenlake import registry
from sirenlake.feeds import FEEDS, get_feed
from sirenlake.functions.times import Period
from sirenlake.lake.spec import Quarantine
from sirenlake.lake.store import Lake
from sirenlake.operators.frames import create_literal_df
from sirenlake.plans import refresh
from sirenlake.plans.extract import lake_topics
from sirenlake.plans.incremental import LOAD_REPORT_SCHEMA
from sirenlake.serving.gold import publish_gold
from sirenlake.session import build_session
from sirenlake.sources.inputs import InputReader
from sirenlake.sources.topics import KafkaTopics, MessageLog
from sirenlake.streaming.landing import BULK_BATCH_CONFIG, BatchConfig
from sirenlake.streaming.service import Schedule, MedallionService

# Options of `run` that are passed to the query as keyword arguments of the same name.
_QUERY_OPTIONS = (
    *("period", "count", "neighborhoods", "categories", "acs_year", "csv_path"),
    *("table", "where", "columns", "limit", "feed", "keys"),
)
_CELL_WIDTH = 40


def parse_period(text: str) -> Period:
    """Parse 'all', 'today', YYYY, YYYY-MM or YYYY-MM-DD into a `Period`."""
    if text == "all":
        return Period()
    if text == "today":
        return Period.of_day(datetime.now(UTC).date())
    match [int(part) for part in text.split("-")]:
        case [year]:
            return Period.of_year(year)
        case [year, month]:
            return Period.of_month(year, month)
        case _:
            return Period.of_day(date.fromisoformat(text))


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_seconds(text: str) -> timedelta:
    """Parse a number of seconds into a `timedelta`."""
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    feed_names = [feed.name for feed in FEEDS]
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    load_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a lake to read"
    )
    load_parser.add_argument(
        "--run-time", type=parse_time, help="run as of this time; default: now"
    )
    load_parser.add_argument(
        "--database", help="keep the gold tables current in this SQL database"
    )
    topics_parser = argparse.ArgumentParser(add_help=False, parents=[load_parser])
    topics_parser.add_argument(
        "--kafka", metavar="SERVERS", help="use the topics of this Kafka cluster"
    )

    parser = argparse.ArgumentParser(prog="sirenlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and query")

    run_parser = subparsers.add_parser(
        "run", parents=[topics_parser], help="run one job or query"
    )
    run_parser.add_argument("name", choices=registry.all_queries(), metavar="NAME")
    run_parser.add_argument(
        "--lake", help="lake that a job writes to; default: a scratch lake"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet, instead of showing it"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to show"
    )
    run_parser.add_argument(
        "--period", type=parse_period, help="all, today, YYYY, YYYY-MM or YYYY-MM-DD"
    )
    run_parser.add_argument("--count", type=int, help="length of a ranking or list")
    run_parser.add_argument(
        "--neighborhoods", nargs="*", help="for trend lines; none means all"
    )
    run_parser.add_argument(
        "--categories", nargs="*", help="for trend lines; none means all"
    )
    run_parser.add_argument(
        "--acs-year", type=int, help="the census year to clean, or of --csv-path"
    )
    run_parser.add_argument(
        "--csv-path", help="a census CSV file, or a folder of files named by year"
    )
    run_parser.add_argument("--table", help="the gold table to read")
    run_parser.add_argument("--where", help="SQL condition on its rows")
    run_parser.add_argument(
        "--columns", nargs="+", help="its columns to return; default: all"
    )
    run_parser.add_argument(
        "--limit", type=int, help="the most rows to return; default: all"
    )
    run_parser.add_argument(
        "--feed", choices=feed_names, help="where to look keys up; default: in both"
    )
    run_parser.add_argument(
        "--keys", nargs="+", help="incident numbers or offense ids to look up"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[load_parser], help="load a feed's new deliveries"
    )
    refresh_parser.add_argument("feed", choices=feed_names)
    refresh_parser.add_argument("--lake", required=True, help="lake to write to")

    serve_parser = subparsers.add_parser(
        "serve", parents=[topics_parser], help="keep a lake current"
    )
    serve_parser.add_argument("--lake", required=True, help="lake to write to")
    serve_parser.add_argument(
        "--published", action="store_true", help="read the lake's topic folders"
    )
    serve_parser.add_argument(
        "--max-rows",
        type=int,
        default=BULK_BATCH_CONFIG.max_rows,
        help="per topic and batch",
    )
    duration_kwargs = {"type": parse_seconds, "metavar": "SECONDS"}
    serve_parser.add_argument(
        "--max-age",
        **duration_kwargs,
        default=BULK_BATCH_CONFIG.max_age,
        help="between two batches",
    )
    serve_parser.add_argument(
        "--replay-memory",
        **duration_kwargs,
        help="drop copies of so recent messages early",
    )

    show_parser = subparsers.add_parser(
        "show", parents=[session_parser], help="look into a stored table"
    )
    show_parser.add_argument(
        "table", choices=sorted(registry.all_tables()), metavar="TABLE"
    )
    show_parser.add_argument("--lake", required=True)
    show_parser.add_argument(
        "--where", default="true", help="SQL condition on the rows"
    )
    show_parser.add_argument(
        "--columns", nargs="+", help="lineage columns can be named too"
    )
    show_parser.add_argument("--rows", type=int, default=20)

    catalog_parser = subparsers.add_parser(
        "catalog", parents=[session_parser], help="name the gold tables for SQL"
    )
    catalog_parser.add_argument("--lake", required=True)
    catalog_parser.add_argument(
        "--database", required=True, help="the database of Spark's catalog to use"
    )
    return parser


def _list_queries() -> None:
    for package in registry.PACKAGES:
        print(f"\n{package}")
        for name, query in sorted(registry.queries_in(package).items()):
            print(f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}")


def _find_unsupported_options(arguments: argparse.Namespace) -> list[str]:
    """Return the provided options that the selected query would ignore."""
    query_params = inspect.signature(registry.all_queries()[arguments.name]).parameters
    supported = {name: name in query_params for name in (*_QUERY_OPTIONS, "lake")}
    has_lake = arguments.lake is not None
    supported |= {
        "kafka": "topics" in query_params,
        "run_time": has_lake,
        "database": has_lake,
    }
    provided = [name for name in supported if getattr(arguments, name) is not None]
    return [f"--{name.replace('_', '-')}" for name in provided if not supported[name]]


def _lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        arguments.lake,
        arguments.run_time or datetime.now(UTC),
        arguments.database,
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options: dict[str, Any] = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if arguments.lake:
        options["lake"] = _lake(spark, arguments)
    if arguments.kafka:
        options["topics"] = KafkaTopics(spark, arguments.kafka)
    result_df = registry.all_queries()[arguments.name](spark, arguments.data, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=_CELL_WIDTH)


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = _lake(spark, arguments)
    inputs = InputReader(spark, arguments.data)
    reports = refresh.refresh_feed(lake, get_feed(arguments.feed), inputs)
    create_literal_df(spark, reports, LOAD_REPORT_SCHEMA).show(truncate=False)


def _run_service(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = _lake(spark, arguments)
    inputs = InputReader(spark, arguments.data)
    if arguments.kafka:
        topics = KafkaTopics(spark, arguments.kafka)
    else:
        topics = lake_topics(lake) if arguments.published else MessageLog(inputs)
    schedule = Schedule(
        BatchConfig(arguments.max_rows, arguments.max_age, arguments.replay_memory)
    )
    MedallionService(
        lake, inputs, topics, schedule, lambda: arguments.run_time or datetime.now(UTC)
    ).run()


def _show_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    spec = registry.all_tables()[arguments.table]
    lake.table(spec.table if isinstance(spec, Quarantine) else spec).built()
    table_df = lake.read(spec, lineage=True)
    result_df = table_df.filter(arguments.where).select(
        *(arguments.columns or lake.read(spec).columns)
    )
    result_df.show(arguments.rows, truncate=_CELL_WIDTH)


def _publish_catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        *publish_gold(Lake(spark, arguments.lake, database=arguments.database)),
        sep="\n",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_queries()
        return
    if arguments.command == "run" and (
        unsupported := _find_unsupported_options(arguments)
    ):
        parser.error(f"{arguments.name} cannot use {', '.join(unsupported)} here")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sirenlake").setLevel(logging.INFO)
    handlers = {
        "run": _run,
        "refresh": _run_refresh,
        "serve": _run_service,
        "show": _show_query,
        "catalog": _publish_catalog,
    }
    handlers[arguments.command](build_session(arguments.master), arguments)
