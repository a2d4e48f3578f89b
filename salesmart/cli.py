"""Command-line interface for pipeline runs, backfills and individual jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from salesmart.catalog import HEADERS, LINES
from salesmart.clock import BUSINESS_TIMEZONE, RunClock
from salesmart.ingest.loads import BadRowPolicy, LoadOptions, backfill
from salesmart.ingest.staging import Staging
from salesmart.plans.run import Folders, run
from salesmart.session import build_session
from salesmart.sources.database import Database
from salesmart.sources.exports import ExportSource
from salesmart.sources.extracts import VERSIONED_TABLES, ExtractSource
from salesmart.sources.lake import Lake
from salesmart.sources.live import LiveSource
from salesmart.warehouse.calendar import CalendarOptions

EXIT_LOAD_FAILED = 3
EXIT_TESTS_FAILED = 4
EXIT_INCOMPLETE = 5

_JOB_PACKAGES = (
    "plans",
    "ingest",
    "warehouse",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "learning",
)
_MAX_DISPLAY_ROWS = 50


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``jobs`` modules that take ``source_dir`` and return a DataFrame."""
    jobs_by_name = {}
    for module in (
        import_module(f"salesmart.{package}.jobs") for package in _JOB_PACKAGES
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            hints = function.__annotations__
            if (
                "source_dir" in hints
                and hints["return"] is DataFrame
                and not name.startswith("_")
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesmart", description="A sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument("mode", choices=("full", "daily"))
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extracts", help="folder of Parquet extracts")
    source_group.add_argument(
        "--exports", help="folder with a CSV or Parquet export of each table"
    )
    source_group.add_argument(
        "--connection",
        type=Path,
        help="JSON file with url, properties, tables and feed_url",
    )
    run_parser.add_argument(
        "--root",
        required=True,
        help="folder for the lake, staging, warehouse and reports",
    )
    run_parser.add_argument(
        "--at",
        type=_parse_instant,
        help="the run instant, such as 2024-09-01T17:00Z; by default now",
    )
    run_parser.add_argument(
        "--zone", default=BUSINESS_TIMEZONE, help="the business's time zone"
    )
    run_parser.add_argument(
        "--calendar",
        help="CSV file of a fixed calendar; by default it grows with the staged dates",
    )
    run_parser.add_argument(
        "--extend-calendar",
        action="store_const",
        const=True,
        help="let a fixed calendar grow too",
    )
    run_parser.add_argument(
        "--columns",
        type=Path,
        help="JSON file: by table, what the source calls each renamed column",
    )
    run_parser.add_argument(
        "--bad-rows",
        choices=get_args(BadRowPolicy),
        help="by default full runs quarantine, daily ones stop",
    )
    run_parser.add_argument(
        "--formats",
        action="store_true",
        help="also refuse over-long text and broken UUIDs or XML",
    )
    run_parser.add_argument(
        "--retry", action="store_true", help="give quarantined rows another try"
    )
    run_parser.add_argument(
        "--no-carts",
        dest="carts",
        action="store_false",
        help="leave out the shopping carts",
    )
    run_parser.add_argument(
        "--batch", help="a new batch id, to extract a failed day again"
    )
    run_parser.add_argument(
        "--open-versions",
        action="store_true",
        help="join each line to one product version only",
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    backfill_parser.add_argument("--extracts", required=True)
    backfill_parser.add_argument("--root", required=True)
    backfill_parser.add_argument(
        "--tables",
        nargs="+",
        choices=VERSIONED_TABLES,
        default=[HEADERS.name, LINES.name],
    )
    backfill_parser.add_argument("--max-batches", type=int)

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("--extracts", required=True)
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    add_command("jobs", _list_jobs)
    return parser


def _run_pipeline(options: argparse.Namespace) -> int:
    """Load staging, build and test the warehouse, and store the reports."""
    spark = build_session()
    clock = RunClock(options.at or datetime.now(UTC), options.zone)
    if options.connection:
        settings = json.loads(options.connection.read_text())
        database = Database(spark, settings["url"], settings.get("properties", {}))
        source = LiveSource(
            database, settings["tables"], clock, settings.get("feed_url")
        )
    else:
        source = (
            ExportSource(spark, options.exports)
            if options.exports
            else ExtractSource(spark, options.extracts)
        )
    column_mappings = json.loads(options.columns.read_text()) if options.columns else {}
    result = run(
        spark,
        source,
        options.mode,
        clock,
        Folders.under(options.root),
        options=LoadOptions(
            options.bad_rows,
            options.formats,
            options.carts,
            options.retry,
            column_mappings,
        ),
        calendar=CalendarOptions(options.calendar, options.extend_calendar),
        all_product_versions=not options.open_versions,
        batch=options.batch,
    )

    result.manifest.orderBy("table_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    if not result.refreshed:
        print(
            "A table failed to load, so the warehouse was not refreshed. Its bad rows are in quarantine."
        )
        return EXIT_LOAD_FAILED
    post_run_checks = (
        (
            result.manifest.filter("status = 'unreadable'"),
            "the currency feed gave no usable answer",
            EXIT_INCOMPLETE,
        ),
        (
            result.outside_calendar,
            "these staged dates are not in the calendar, and so not in the facts",
            EXIT_INCOMPLETE,
        ),
        (
            result.test_results.filter("NOT passed"),
            "these tests failed",
            EXIT_TESTS_FAILED,
        ),
    )
    exit_code = 0
    for failures_df, message, code in post_run_checks:
        if not failures_df.isEmpty():
            print(f"The warehouse and the reports were stored, but {message}:")
            failures_df.show(_MAX_DISPLAY_ROWS, truncate=False)
            exit_code = code
    return exit_code


def _run_backfill(options: argparse.Namespace) -> None:
    """Load the deliveries of missed days into staging."""
    spark = build_session()
    folders = Folders.under(options.root)
    source = ExtractSource(spark, options.extracts)
    lake = Lake(spark, folders.lake)
    staging = Staging.at(spark, folders.staging)
    table_names = [name for name in VERSIONED_TABLES if name in options.tables]
    log_df = backfill(
        source,
        lake,
        staging,
        table_names,
        options.first,
        options.last,
        options.max_batches,
    )
    log_df.orderBy("data_date", "table_name").show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a folder of extracts."""
    result_df = jobs()[options.name](build_session(), options.extracts)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _parse_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        raise argparse.ArgumentTypeError("add a UTC offset, such as Z or +07:00")
    return instant
