"""Publish the data for the volume and saving pages as JSON records, partitioned by month.

A rerun overwrites all files. The ``header`` holds the generation timestamp and is written last.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.functions.exact import published
from haulbook.functions.periods import is_month, month_key
from haulbook.jobs import volume
from haulbook.jobs.runlog import read_completed_tables, get_generation_time
from haulbook.operators.execution import (
    materialize_as_table,
    new_scratch_path,
    run_concurrently,
)
from haulbook.operators.joins import join_lookups
from haulbook.operators.rollup import sum_by_keys
from haulbook.operators.rows import aliased, project
from haulbook.reports import cube, saving
from haulbook.reports.volume import VOLUME_SUM_COLUMNS
from haulbook.sources.store import rebalance_for_write, read_stored, write_table
from haulbook.staging.inputs import Inputs

# The output schema of each record set. Those with a month_key column are partitioned by it.
SCHEMAS = {
    "volume_facts": (
        "day_code bigint, company_code bigint, carrier_id bigint, location_id bigint, "
        "invoices bigint, weight decimal(28, 3), goods_value decimal(28, 2), month_key string"
    ),
    "volume_dictionaries": f"dimension string, {volume.ENTRY_SCHEMA}",
    "volume_carriers": volume.CARRIER_SCHEMA,
    "volume_locations": volume.LOCATION_SCHEMA,
    "volume_header": "generated_at string",
    "saving_lines": (
        "day date, month_key string, day_text string, manifest string, vehicle string, "
        "city string, invoices bigint, vehicles bigint, weight decimal(28, 3), "
        "goods_value decimal(28, 2), dedicated_cost decimal(28, 2), ltl_cost decimal(28, 2)"
    ),
    "saving_months": (
        "period string, label string, first_day date, last_day date, manifests bigint, "
        "vehicles bigint, weight decimal(28, 1), dedicated_cost decimal(28, 2), "
        "ltl_cost decimal(28, 2), saving decimal(28, 2)"
    ),
    "saving_header": "generated_at string, span string, vehicle_types array<string>",
}
_LINE_SUM_COLUMNS = (
    "invoices",
    "vehicles",
    "weight",
    "goods_value",
    "dedicated_cost",
    "ltl_cost",
)


def read_published(
    spark: SparkSession, output: str, name: str, month: str | None = None
) -> DataFrame:
    """Read a published record set, pruning to the ``month`` partition if given."""
    records = read_stored(spark, f"{output}/published/{name}", SCHEMAS[name], "json")
    return records if month is None else records.filter(F.col("month_key") == month)


def volume_data_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and publish the encoded cube, then decode its files and return control totals."""
    output = output or new_scratch_path(spark, "volume_data")
    volume.volume_encoded(spark, folder, output)
    publish_cube(spark, output)
    facts = read_published(spark, output, "volume_facts")
    decoded = cube.decode(
        facts, read_published_dimensions(spark, output), "carrier_id", "location_id"
    )
    aggregates = aliased(
        records="count(*)",
        first_day="min(day)",
        last_day="max(day)",
        carriers="count(DISTINCT carrier_id)",
        locations="count(DISTINCT location_id)",
        deliveries="count(DISTINCT day, customer_key, carrier_key)",
        **{name: f"sum({name})" for name in VOLUME_SUM_COLUMNS},
    )
    return published(
        decoded.groupBy(month_key().alias("month_key"), "company", "region").agg(
            *aggregates
        )
    )


def publish_cube(spark: SparkSession, output: str) -> None:
    """Publish the facts and dimensions from the completed volume job run in ``output``."""
    names = [
        "volume_encoded",
        "volume_dictionaries",
        "volume_carriers",
        "volume_locations",
    ]
    tables = read_completed_tables(spark, output, volume.JOB, names)
    day_lookup = volume.read_dimensions(spark, output).codes("day", "day_code")
    facts = join_lookups(tables.pop("volume_encoded"), (day_lookup, ["day_code"]))
    _publish(
        output, {**tables, "volume_facts": facts.withColumn("month_key", month_key())}
    )
    _publish(
        output, {"volume_header": _add_generated_at(spark.range(1, numPartitions=1))}
    )


def read_published_dimensions(spark: SparkSession, output: str) -> cube.Dimensions:
    """Read the dimensions that ``reports.cube.decode`` needs to decode the published facts."""
    entries = read_published(spark, output, "volume_dictionaries")
    names = (*cube.FACT_CODES, *cube.LOCATION_CODES)
    return cube.Dimensions(
        read_published(spark, output, "volume_carriers"),
        read_published(spark, output, "volume_locations"),
        {name: entries.filter(F.col("dimension") == name) for name in names},
    )


def saving_data_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the manifest lines, monthly savings and vehicle types, and return monthly totals."""
    output = output or new_scratch_path(spark, "saving_data")
    manifests = materialize_as_table(Inputs(spark, folder).manifests)
    monthly = saving.monthly(manifests).filter(is_month())
    _publish(
        output, {"saving_lines": saving.detail(manifests), "saving_months": monthly}
    )
    date_range = " || ' a ' || ".join(
        f"date_format({agg}(day), 'dd/MM/yyyy')" for agg in ("min", "max")
    )
    header = manifests.agg(
        *aliased(span=date_range, vehicle_types="sort_array(collect_set(vehicle))")
    )
    _publish(output, {"saving_header": _add_generated_at(header)})

    lines = project(read_published(spark, output, "saving_lines"), "*", lines="1L")
    monthly = read_published(spark, output, "saving_months").withColumnRenamed(
        "period", "month_key"
    )
    totals = sum_by_keys(lines, ["month_key"], ["lines", *_LINE_SUM_COLUMNS])
    joined = monthly.select("month_key", "label", "saving").join(totals, "month_key")
    header = read_published(spark, output, "saving_header")
    header_columns = {
        name: header.select(name).scalar() for name in ("span", "vehicle_types")
    }
    return published(joined.withColumns(header_columns))


def _add_generated_at(header: DataFrame) -> DataFrame:
    return header.withColumn("generated_at", F.lit(get_generation_time()))


def _publish(output: str, tables: Mapping[str, DataFrame]) -> None:
    def write(name: str) -> None:
        schema = StructType.fromDDL(SCHEMAS[name])
        records = tables[name].select(*(F.col(f.name).cast(f.dataType) for f in schema))
        partition_by = [column for column in records.columns if column == "month_key"]
        write_table(
            rebalance_for_write(records, *partition_by),
            f"{output}/published/{name}",
            partition_by,
            "json",
        )

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(spark, {name: partial(write, name) for name in tables})
