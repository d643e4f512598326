"""Volume job: build and store a dictionary-encoded national cube from the invoice export."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import published
from haulbook.functions.periods import month_key
from haulbook.jobs.runlog import MONTH, JobRun, read_completed_tables, logged_run
from haulbook.operators.execution import (
    materialize_as_table,
    new_scratch_path,
    run_concurrently,
)
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import aliased
from haulbook.reports import cube, quality, volume
from haulbook.sources.rules import Rules
from haulbook.sources.store import read_stored
from haulbook.staging.inputs import Inputs
from haulbook.staging.volume import is_internal

log = logging.getLogger(__name__)

JOB = "national_volume"
RECENT_DAYS = 45
SOUTH_FILTERS = {"company": ("09", "30"), "region": ("Sudeste", "Sul")}

CARRIER_SCHEMA = (
    "carrier_id bigint, carrier_key string, carrier_name string, carrier_label string"
)
LOCATION_SCHEMA = (
    "location_id bigint, customer_key string, customer_name string, uf string, city string, "
    "region string"
)
ENTRY_SCHEMA = "entry string, entry_code bigint"


def national_volume_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cube, its dimensions and data quality reports, and return the stored cube decoded.

    The export is scanned once, reading only the columns that the cube needs. The fact table is
    partitioned by month. A rerun overwrites every table.
    """
    with logged_run(spark, JOB, output) as run:
        inputs = Inputs(spark, folder)
        dated_invoices = inputs.dated_invoices
        rules = inputs.rules
        run.begin()
        all_cells = materialize_as_table(cube.cube_cells(dated_invoices))
        cells = all_cells.filter(~is_internal(rules))
        members = _aggregate_dimension_members(all_cells, rules)
        results = run_concurrently(
            spark,
            {
                "facts": lambda: _write_cube(run, cells, members, rules),
                "doubts": lambda: _report_quality_issues(
                    run, members.filter("day IS NULL"), rules
                ),
                "totals": lambda: run.note(**volume.totals(cells).first().asDict()),
            },
        )
        return cube.decode(results["facts"], read_dimensions(spark, run.output))


def volume_encoded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write only the cube and its dimensions, and return the dictionary-encoded cube."""
    with logged_run(spark, JOB, output) as run:
        inputs = Inputs(spark, folder)
        cells = cube.cube_cells(inputs.volume)
        run.begin()
        cells = materialize_as_table(cells)
        return _write_cube(
            run, cells, _aggregate_dimension_members(cells, inputs.rules), inputs.rules
        )


def stored_cube_cut(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cube, then query it for all days, the latest 45, and the latest 45 in the south."""
    output = output or new_scratch_path(spark, JOB)
    volume_encoded(spark, folder, output)
    day_lookup = read_dimensions(spark, output).codes("day", "day_code")
    latest = day_lookup.agg(F.max("day")).first()[0]
    recent = {
        "first_day": latest and latest - timedelta(RECENT_DAYS - 1),
        "last_day": latest,
    }
    slices = {
        "whole": {},
        "recent": recent,
        "recent_south": {**recent, "filters": SOUTH_FILTERS},
    }
    level_expr = "array('total', 'carrier', 'carrier_state')[depth] AS level"
    return union_by_name(
        query_cube(spark, output, ["carrier_key", "uf"], **query_kwargs)
        .selectExpr(f"'{name}' AS cut", level_expr, "*")
        .drop("depth")
        for name, query_kwargs in slices.items()
    )


def query_cube(
    spark: SparkSession,
    output: str,
    by: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    filters: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Run ``reports.volume.drill_down`` on stored cells in a date range that match all ``filters``.

    ``filters`` maps columns to their allowed values. Month partitions outside the range are pruned.
    """
    first_day = first_day or date.min
    last_day = last_day or date.max
    month_filter = F.col(MONTH).between(str(first_day)[:7], str(last_day)[:7])
    query_columns = {name.lower() for name in (*by, *(filters or {}))}
    cells = read_cube(spark, output, month_filter, places=query_columns)
    cells = cells.filter(f"day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
    for column, allowed_values in (filters or {}).items():
        cells = cells.filter(F.col(column).isin(*allowed_values))
    customer_column = (
        "customer_key"
        if "customer_key" in query_columns
        else cube.LOCATION_CODES["customer_key"]
    )
    return published(
        volume.drill_down(cube.cast_to_decimals(cells), by, customer_column)
    )


def read_cube(
    spark: SparkSession,
    output: str,
    month_filter: Column | None = None,
    places: Collection[str] | None = None,
) -> DataFrame:
    """Read and decode the cube of a successful run.

    The result, filtered or not, is valid input for all of ``reports.volume``. If ``places`` is
    given, only those location columns are decoded and the others stay encoded.
    """
    (facts,) = read_completed_tables(
        spark, output, JOB, ["volume_encoded"], month_filter
    ).values()
    return cube.decode(facts, read_dimensions(spark, output), places=places)


def _aggregate_dimension_members(cells: DataFrame, rules: Rules) -> DataFrame:
    """Compute the aggregates for the dimensions and data quality checks in one pass over the cube.

    Each row totals a day and company, a location or a carrier; the other key columns are null.
    """
    grouping_sets = [
        ["internal", *key]
        for key in (cube.FACT_CODES, cube.LOCATION_COLUMNS, cube.CARRIER_COLUMNS)
    ]
    flagged = cells.withColumn("internal", is_internal(rules))
    sums = aliased(**{name: f"sum({name})" for name in volume.VOLUME_SUM_COLUMNS})
    return materialize_as_table(
        flagged.groupingSets(grouping_sets, "internal", *cube.CELL_KEY).agg(*sums)
    )


def _write_cube(
    run: JobRun, cells: DataFrame, members: DataFrame, rules: Rules
) -> DataFrame:
    """Write the dimensions, then the facts encoded with them, and return the stored facts."""
    external = members.filter("NOT internal")
    carriers = external.filter("carrier_key IS NOT NULL")
    locations = external.filter("uf IS NOT NULL")
    run_concurrently(
        run.spark,
        {
            "carriers": lambda: run.write("volume_carriers", cube.carriers(carriers)),
            "locations": lambda: run.write(
                "volume_locations", cube.locations(locations, rules)
            ),
            "dictionaries": lambda: run.write(
                "volume_dictionaries", cube.dictionaries(external, rules), ["dimension"]
            ),
        },
    )
    with_month = cells.withColumn(MONTH, month_key())
    facts = cube.encode(with_month, read_dimensions(run.spark, run.output), MONTH)
    return run.write("volume_encoded", facts, [MONTH])


def read_dimensions(spark: SparkSession, output: str) -> cube.Dimensions:
    """Read the dimension tables needed to decode an output folder's ``volume_encoded``."""
    dictionaries = {
        name: read_stored(
            spark, f"{output}/volume_dictionaries/dimension={name}", ENTRY_SCHEMA
        )
        for name in (*cube.FACT_CODES, *cube.LOCATION_CODES)
    }
    return cube.Dimensions(
        read_stored(spark, f"{output}/volume_carriers", CARRIER_SCHEMA),
        read_stored(spark, f"{output}/volume_locations", LOCATION_SCHEMA),
        dictionaries,
    )


def _report_quality_issues(run: JobRun, members: DataFrame, rules: Rules) -> None:
    """Write the full data quality reports, which may be large, and log one line per issue type."""
    tables = run.write_all(
        {
            "internal_customer_report": lambda: quality.internal_customers(
                members, rules
            ),
            "dq_volume": lambda: quality.volume_issues(
                members, rules, F.col("internal")
            ),
        }
    )
    internal_issues = tables["internal_customer_report"].selectExpr(
        "IF(excluded, 'excluded_internal_customer', 'unlisted_internal_customer') AS issue",
        "invoices",
    )
    issues = internal_issues.unionByName(tables["dq_volume"].drop("entry"))
    summary = issues.groupBy("issue").agg(
        *aliased(entries="count(*)", invoices="sum(invoices)")
    )
    for issue, entry_count, invoice_count in sorted(summary.collect()):
        log.warning("%s: %d entries on %d invoices", issue, entry_count, invoice_count)
