"""Ingest exported sheets into typed tables and reject sources with missing columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import published
from haulbook.functions.periods import month_key
from haulbook.operators.rollup import sum_by_keys, union_by_name
from haulbook.operators.rows import project
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.headers import MissingColumnsError
from haulbook.sources.layouts import LAYOUTS, MANIFESTS, ORDERS_PLANNED, TRIPS
from haulbook.sources.sheets import read_sheets
from haulbook.sources.store import rebalance_for_write, write_table
from haulbook.staging.manifests import MANIFEST_AMOUNTS, manifests
from haulbook.staging.orders import parse_vehicle_orders
from haulbook.staging.trips import trips_of_a

log = logging.getLogger(__name__)


class SourceCandidate(NamedTuple):
    """A DataFrame to validate as a source table, identified by its ``variant`` label."""

    source: str
    variant: str
    rows: DataFrame


def validate_sources(
    spark: SparkSession, candidates: Iterable[SourceCandidate]
) -> DataFrame:
    """Validate each candidate by its column names alone. Only accepted candidates are scanned."""
    return union_by_name(_validate_source(spark, candidate) for candidate in candidates)


def _validate_source(spark: SparkSession, candidate: SourceCandidate) -> DataFrame:
    try:
        LAYOUTS[candidate.source].locate(candidate.rows.columns)
    except MissingColumnsError as error:
        log.warning("refused %s of %s", candidate.variant, error)
        missing, count_df = error.missing, spark.sql(
            "SELECT CAST(NULL AS BIGINT) AS count"
        )
    else:
        missing, count_df = [], candidate.rows.groupBy().count()
    return project(
        count_df,
        source=F.lit(candidate.source),
        variant=F.lit(candidate.variant),
        accepted=F.lit(not missing),
        missing=F.lit(",".join(missing)),
        row_count="count",
    )


def ingest_trip_sheets(
    spark: SparkSession, sheets_path: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load operator a's schedule sheets into the ``trips`` table, partitioned by month."""
    parsed = trips_of_a(read_sheets(spark, sheets_path, TRIPS), settings).drop(
        "operator"
    )
    by_month = rebalance_for_write(
        parsed.withColumn("month_key", month_key()), "month_key"
    )
    stored = write_table(by_month, f"{output}/trips", ["month_key"])
    return published(stored.drop("month_key"))


def ingest_order_sheets(
    spark: SparkSession, sheets_path: str, output: str
) -> DataFrame:
    """Load order sheets with any header variant into the ``orders`` table, which may be empty."""
    parsed = parse_vehicle_orders(read_sheets(spark, sheets_path, ORDERS_PLANNED))
    return published(write_table(parsed, f"{output}/orders"))


def ingest_manifest_sheets(
    spark: SparkSession, sheets_path: str, output: str
) -> DataFrame:
    """Load manifest sheets into ``manifests`` and return control totals for reconciliation.

    Each export has its own subfolder, whose name is stored in the ``layout`` column.
    """
    subfolder = F.expr(
        "url_decode(replace(element_at(split(file, '/'), -2), '+', '%2B'))"
    )
    sheets_df = read_sheets(spark, sheets_path, MANIFESTS).withColumn(
        "layout", subfolder
    )
    stored = write_table(manifests(sheets_df, "layout"), f"{output}/manifests")
    with_count = stored.withColumn("manifests", F.lit(1))
    return published(
        sum_by_keys(
            with_count, ["layout", "month_key"], ["manifests", *MANIFEST_AMOUNTS]
        )
    )
