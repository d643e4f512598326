"""CLI to run queries and jobs, query stored tables, ingest sheets, apply loads and run streams."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.catalog import QUERIES
from haulbook.jobs import ingest
from haulbook.jobs.channels import ChannelLookup
from haulbook.jobs.matches import MatchStore
from haulbook.jobs.period_report import build_period_report
from haulbook.jobs.refresh import DailyVolume
from haulbook.jobs.revisions import ScheduleVersions
from haulbook.jobs.volume import query_cube
from haulbook.reports.periods import filter_period
from haulbook.session import build_session
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.headers import SourceError
from haulbook.staging.inputs import Inputs
from haulbook.streaming.cube import VolumeCube
from haulbook.streaming.daily import FleetUtilisation, TripMetrics
from haulbook.streaming.distinct import DeliveryCounts, RedeliveryCounts
from haulbook.streaming.matching import DepartureMatches
from haulbook.streaming.runner import read_landing_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if an input fails validation."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    settings = Settings.from_file(options.settings) if options.settings else DEFAULTS
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.action(spark, options, settings)
    except SourceError as error:
        log.error("%s", error)
        return 1
    _save_or_show(result, options)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", metavar="FILE", help="JSON that overrides default settings"
    )
    common.add_argument(
        "--period", help="keep only a day (2026-03-14), a month (2026-03) or all"
    )
    common.add_argument(
        "--operator", choices=("a", "b", "both"), help="keep only this operator"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="haulbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every query and job.")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common], help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_query)
    run_parser.add_argument("name", choices=QUERIES, metavar="name")
    run_parser.add_argument("input", help="folder of source tables")
    run_parser.add_argument(
        "--output", help="folder of the tables or models that a job stores or checks"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("output", help="folder that the main job has written")

    cut_parser = add_command("cut", _run_cube_query)
    cut_parser.add_argument("output", help="folder that the volume job has written")
    cut_parser.add_argument(
        "--by", nargs="*", default=[], help="columns to drill down by"
    )
    cut_parser.add_argument("--first-day", type=date.fromisoformat)
    cut_parser.add_argument("--last-day", type=date.fromisoformat)
    cut_parser.add_argument(
        "--only", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )

    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument("kind", choices=("trips", "orders", "manifests"))
    ingest_parser.add_argument("sheets", help="folder of CSV sheets")
    ingest_parser.add_argument("output")

    apply_parser = add_command("apply", _apply)
    apply_parser.add_argument(
        "kind",
        choices=("volume", "channels", "occurrences", "late-invoices", "schedule"),
    )
    apply_parser.add_argument("input", help="folder of the source tables of this load")
    apply_parser.add_argument("store")
    apply_parser.add_argument(
        "--load-no", type=int, help="required for volume and channels"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "kind",
        choices=("trips", "fleet", "deliveries", "redeliveries", "cube", "matches"),
    )
    stream_parser.add_argument(
        "landing", help="folder with one subfolder of Parquet files per table"
    )
    stream_parser.add_argument("store")
    stream_parser.add_argument(
        "--input", help="folder of the static tables (default: the landing folder)"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch at this interval: '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _run_query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a query or job on a directory of source tables."""
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    if options.output and "output" not in query_params:
        raise SystemExit(
            f"{options.name} stores nothing by itself; use --save to keep its result"
        )
    kwargs = {"output": options.output, "settings": settings}
    return query(
        spark, options.input, **{k: v for k, v in kwargs.items() if k in query_params}
    )


def _run_report(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Show the KPI cards and tables for one --period from the main job's stored output."""
    return build_period_report(spark, options.output, options.period or "all")


def _run_cube_query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Query a slice of the stored volume cube."""
    filters = {column: values for column, *values in options.only}
    return query_cube(
        spark, options.output, options.by, options.first_day, options.last_day, filters
    )


def _run_ingest(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Load exported sheets into a typed table."""
    if options.kind == "trips":
        return ingest.ingest_trip_sheets(
            spark, options.sheets, options.output, settings
        )
    if options.kind == "orders":
        return ingest.ingest_order_sheets(spark, options.sheets, options.output)
    return ingest.ingest_manifest_sheets(spark, options.sheets, options.output)


def _apply(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Apply an incremental load to a stored table."""
    inputs = Inputs(spark, options.input, settings)
    if options.kind in ("volume", "channels") and options.load_no is None:
        raise SystemExit(f"apply {options.kind} needs --load-no")
    if options.kind == "volume":
        daily_volume = DailyVolume(spark, options.store, inputs.rules)
        daily_volume.apply(options.load_no, f"{inputs.folder}/invoices.parquet")
        return daily_volume.totals()
    if options.kind == "channels":
        lookup = ChannelLookup(spark, options.store)
        lookup.merge(inputs.source("customer_registry"), options.load_no)
        return lookup.outcomes(options.load_no)
    if options.kind == "schedule":
        schedule = ScheduleVersions(spark, options.store)
        return schedule.days_after(schedule.receive(inputs.trips_of_a))
    match_store = MatchStore(spark, options.store, settings)
    if options.kind == "late-invoices":
        return match_store.restate(inputs.source("invoices"))
    match_store.enter(inputs.source("occurrences"), inputs.source("invoices"))
    return match_store.read()


def _run_stream(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Update a stored table by streaming files from a landing directory."""
    static_inputs = Inputs(spark, options.input or options.landing, settings)

    def read_streams(*table_names: str) -> list[DataFrame]:
        return [
            read_landing_stream(spark, options.landing, name, options.files_per_batch)
            for name in table_names
        ]

    store_path = options.store
    match options.kind:
        case "trips":
            table = TripMetrics(spark, store_path, settings)
            sources = read_streams("trips", "trips_b")
        case "fleet":
            table = FleetUtilisation(spark, store_path)
            sources = read_streams("fleet_offered", "fleet_used")
        case "deliveries":
            table = DeliveryCounts(spark, store_path, settings)
            sources = [*read_streams("invoices"), static_inputs.rules]
        case "redeliveries":
            table = RedeliveryCounts(spark, store_path, settings)
            sources = [
                *read_streams("occurrences"),
                static_inputs.source("invoices"),
                static_inputs.rules,
            ]
        case "cube":
            table = VolumeCube(spark, store_path)
            sources = [*read_streams("invoices"), static_inputs.rules]
        case _:
            table = DepartureMatches(spark, store_path, settings)
            sources = read_streams("occurrences", "invoices")
    table.start(*sources, every=options.every).awaitTermination()
    return table.read()


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.period and {"period", "day", "month_key"}.isdisjoint(result.columns):
        raise SystemExit("this result has no periods, so --period does not apply")
    if options.operator and "operator" not in result.columns:
        raise SystemExit("this result has no operators, so --operator does not apply")
    if options.period:
        result = filter_period(result, options.period)
    if options.operator:
        result = result.filter(F.col("operator") == options.operator)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(MAX_DISPLAY_ROWS)
