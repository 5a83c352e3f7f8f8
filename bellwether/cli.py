"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellwether.jobs import load
from bellwether.jobs.cycle import run_cycle
from bellwether.jobs.dimension import merge_catalog
from bellwether.jobs.exports import CSV_OPTIONS
from bellwether.jobs.flags import apply_reviews, flag_decimal_errors
from bellwether.jobs.ingest import ingest
from bellwether.jobs.upkeep import compact_patches, tidy_up
from bellwether.plans.build import Layers, build_models, publish_warehouse
from bellwether.plans.data_tests import ModelTest, run_declared_tests, run_model_tests
from bellwether.plans.models import DASHBOARD_TABLE, MODELS
from bellwether.plans.refresh import LAST_REFRESH, RebuildNeededError, refresh_dashboard
from bellwether.queries import QUERIES, describe_query
from bellwether.rules import DEFAULT_RULES, Rules
from bellwether.session import build_session, checkpoint
from bellwether.sources.catalog import TABLE, VIEW
from bellwether.sources.landing import LandingFolder
from bellwether.sources.stored import (
    BROKEN_FILES,
    DIM,
    FACT,
    FILE_LOAD_STATS,
    LOADED_FILES,
    QUALITY_LOG,
    create_warehouse,
)
from bellwether.sources.tables import read_table, read_tables, stream_table, table_size
from bellwether.sources.warehouse import ConcurrentWriteError, Warehouse
from bellwether.streaming.feeds import FEED_STREAMS, STREAM_TABLES
from bellwether.streaming.landing import landing_load

TABLES = {
    table.name: table
    for table in (FACT, DIM, QUALITY_LOG, BROKEN_FILES, DASHBOARD_TABLE, LAST_REFRESH)
}
TABLES |= {
    table.name: table for table in (LOADED_FILES, FILE_LOAD_STATS, *STREAM_TABLES)
}

_OPTIONS = {
    "query": dict(choices=QUERIES, metavar="QUERY", help="a name that `list` shows"),
    "table": dict(choices=TABLES),
    "stream": dict(choices=FEED_STREAMS),
    "statement": dict(
        help="Spark SQL over the databases raw, staging, intermediate and mart"
    ),
    "--data": dict(required=True, help="the folder of the input tables"),
    "--warehouse": dict(required=True, help="the root folder of the stored tables"),
    "--landing": dict(required=True, help="the root folder of the landed JSON files"),
    "--run-date": dict(
        type=date.fromisoformat, help="the day to load; by default today in UTC"
    ),
    "--record-effects": dict(
        action="store_true",
        help="keep what each file changed, in the table file_effects",
    ),
    "--since": dict(
        type=date.fromisoformat,
        default=date.min,
        help="the first day to look for files in",
    ),
    "--through": dict(
        type=date.fromisoformat, default=date.max, help="the last day to load"
    ),
    "--prefix": dict(default="", help="put before the database name of each layer"),
    "--focus-series": dict(
        default=DEFAULT_RULES.focus_series, help="the series that the regime follows"
    ),
    "--tables": dict(
        nargs="+",
        default=[],
        choices=[model.name for model in MODELS],
        help="models to store as tables",
    ),
    "--views": dict(
        nargs="+",
        default=[],
        choices=[model.name for model in MODELS],
        help="models to keep as views",
    ),
    "--tests": dict(
        nargs="+",
        type=lambda text: ModelTest(*text.split(":")),
        metavar="MODEL:COLUMNS:TEST",
        help="further tests, such as yoy_changes:series_id,obs_year:unique or economic_dashboard:units:not_null",
    ),
    "--strict": dict(action="store_true", help="exit with status 1 if a test fails"),
    "--interval": dict(
        help="keep running with a batch every, say, '5 minutes'; by default stop once caught up"
    ),
    "--output": dict(
        help="a new folder for the whole result; by default the first rows are shown"
    ),
    "--format": dict(choices=("parquet", "orc", "json", "csv"), default="parquet"),
}


def _print_totals(*totals) -> None:
    for entry in totals:
        print(json.dumps(asdict(entry)))


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if args.output is None:
        df.show(truncate=60)
    else:
        options = CSV_OPTIONS if args.format == "csv" else {}
        df.write.save(args.output, args.format, **options)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open an existing warehouse or raise, so that a mistyped path can't silently create a second one."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists():
        raise FileNotFoundError(
            f"there is no warehouse at {args.warehouse}; `init` starts one"
        )
    return warehouse


def _open_layers(spark: SparkSession, args: Namespace) -> Layers:
    return Layers(_open_warehouse(spark, args), args.prefix)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, importing the fact table, metadata and quality log from the data folder if present."""
    available_tables = [
        table
        for table in (FACT, DIM, QUALITY_LOG)
        if table_size(spark, args.data, table.name)
    ]
    warehouse = create_warehouse(spark, args.warehouse, args.data, *available_tables)
    if not available_tables:
        warehouse.begin().commit()
    print(json.dumps({"imported": [table.name for table in available_tables]}))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land the recorded provider responses as payloads and run summaries."""
    responses, catalog = read_tables(
        spark, args.data, "fetch_responses", "series_catalog"
    )
    _print_totals(ingest(responses, catalog, LandingFolder(spark, args.landing)))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one day's landed files, whether or not they were loaded before."""
    warehouse = _open_warehouse(spark, args)
    run_date = args.run_date or datetime.now(UTC).date()
    _print_totals(
        load.load_day(warehouse, LandingFolder(spark, args.landing), run_date)
    )
    tidy_up(warehouse)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load every landed file that is new or was replaced since it was last loaded."""
    warehouse = _open_warehouse(spark, args)
    landing = LandingFolder(spark, args.landing)
    _print_totals(
        *load.catch_up(
            warehouse,
            landing,
            args.since,
            args.through,
            record_effects=args.record_effects,
        )
    )
    tidy_up(warehouse)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay the capture feed into the fact table."""
    _print_totals(
        load.backfill(
            _open_warehouse(spark, args),
            read_table(spark, args.data, "raw_observations"),
        )
    )


def _merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the series metadata by id and upsert names from the catalogue."""
    merged_df = merge_catalog(
        _open_warehouse(spark, args), read_table(spark, args.data, "series_catalog")
    )
    merged_df.groupBy("action").count().show()


def _flag_decimal_errors(spark: SparkSession, args: Namespace) -> None:
    """Flag stored values with a misplaced decimal point, so that the models skip them."""
    _show_or_write(flag_decimal_errors(_open_warehouse(spark, args)), args)


def _apply_reviews(spark: SparkSession, args: Namespace) -> None:
    """Apply the quality flag decisions recorded in flag_reviews."""
    apply_reviews(
        _open_warehouse(spark, args), read_table(spark, args.data, "flag_reviews")
    )


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build all models and run their data tests."""
    layers = _open_layers(spark, args)
    materializations = dict.fromkeys(args.views, VIEW) | dict.fromkeys(
        args.tables, TABLE
    )
    build_models(layers, rules=Rules(args.focus_series), stored_as=materializations)
    report = run_model_tests(layers)
    if args.tests:
        report = report.unionByName(
            run_declared_tests(layers, args.tests), allowMissingColumns=True
        )
    report = checkpoint(report)
    report.show(report.count(), truncate=False)
    return int(args.strict and not report.filter(col("failures") > 0).isEmpty())


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Update the dashboard rows affected by changes since the last build or refresh."""
    refresh_dashboard(_open_layers(spark, args)).groupBy("change_type").count().show()


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest, load and rebuild the models."""
    responses, catalog = read_tables(
        spark, args.data, "fetch_responses", "series_catalog"
    )
    landing = LandingFolder(spark, args.landing)
    _print_totals(
        run_cycle(
            responses,
            catalog,
            landing,
            _open_layers(spark, args),
            Rules(args.focus_series),
        )
    )


def _stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Load payload files as they land, keeping the values from the latest capture."""
    job = landing_load(LandingFolder(spark, args.landing))
    job.start(_open_warehouse(spark, args), args.interval).awaitTermination()


def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the capture feed into a dashboard or monitoring table."""
    warehouse = _open_warehouse(spark, args)
    job = FEED_STREAMS[args.stream](
        stream_table(spark, args.data, "raw_observations"), warehouse
    )
    job.start(warehouse, args.interval).awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Show or export a stored table."""
    _show_or_write(_open_warehouse(spark, args).read(TABLES[args.table]), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the stored tables and the models."""
    publish_warehouse(_open_layers(spark, args))
    _show_or_write(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table by merging in its patches and appended folders."""
    if TABLES[args.table] is FACT:
        compact_patches(_open_warehouse(spark, args))
    else:
        _open_warehouse(spark, args).compact(TABLES[args.table])


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder without modifying the folder."""
    _show_or_write(QUERIES[args.query](spark, args.data), args)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], int | None], str]] = {
    "init": (_init, "--data --warehouse"),
    "ingest": (_ingest, "--data --landing"),
    "load": (_load, "--landing --warehouse --run-date"),
    "catch-up": (_catch_up, "--landing --warehouse --since --through --record-effects"),
    "backfill": (_backfill, "--data --warehouse"),
    "merge-catalog": (_merge_catalog, "--data --warehouse"),
    "flag-slips": (_flag_decimal_errors, "--warehouse --output --format"),
    "apply-reviews": (_apply_reviews, "--data --warehouse"),
    "build": (
        _build,
        "--warehouse --prefix --focus-series --tables --views --tests --strict",
    ),
    "refresh": (_refresh, "--warehouse --prefix"),
    "cycle": (_cycle, "--data --landing --warehouse --prefix --focus-series"),
    "stream-landing": (_stream_landing, "--landing --warehouse --interval"),
    "stream-feed": (_stream_feed, "stream --data --warehouse --interval"),
    "export": (_export, "table --warehouse --output --format"),
    "sql": (_sql, "statement --warehouse --prefix --output --format"),
    "compact": (_compact, "table --warehouse"),
    "query": (_query, "query --data --output --format"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="bellwether", description="Economic time-series jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default whatever spark-submit chose"
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        command.set_defaults(run=handler)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in `spark` or a new session, and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in QUERIES:
            print(f"{name:32}{describe_query(name)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bellwether").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(args.master), args) or 0
    except (
        ConcurrentWriteError,
        FileExistsError,
        FileNotFoundError,
        RebuildNeededError,
    ) as error:
        print(f"bellwether {args.command}: {error}", file=sys.stderr)
        return 1
