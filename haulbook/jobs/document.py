"""Export the report tables as a single nested JSON document for the report pages.

The document grows with the data, so it is never collected into one process. Each record and each
delimiter between arrays becomes a line, and a distributed sort orders the lines. Concatenating
the part files in filename order produces the document.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.jobs.distribution import JOB, distribution_report_job
from haulbook.jobs.runlog import read_completed_tables, get_generation_time
from haulbook.operators.execution import new_scratch_path
from haulbook.operators.ranking import number_rows
from haulbook.operators.rollup import OPERATORS, union_by_name, with_group_aggregate
from haulbook.operators.rows import project
from haulbook.reports.trips import DISTANCE_BANDS, SEGMENTS
from haulbook.settings import DEFAULTS, Settings


class BundleMapping(NamedTuple):
    """Maps a table to a single bundle, or splits it across bundles by the value of ``column``."""

    column: str | None
    bundles: Sequence[str]


_BY_OPERATOR = BundleMapping("operator", [f"operators/{name}" for name in OPERATORS])
_BY_OWN_OPERATOR = BundleMapping("operator", ["operators/a", "operators/b"])
_SEGMENT_BUNDLES = [f"segments/{name}" for name in SEGMENTS]
_BAND_BUNDLES = [f"distance_bands/{name}" for name in DISTANCE_BANDS]

BUNDLE_MAPPINGS = {
    "available_periods": BundleMapping(None, ["filters"]),
    "trip_kpis": BundleMapping("scope", [*_BY_OPERATOR.bundles, *_SEGMENT_BUNDLES]),
    "period_kpis": _BY_OPERATOR,
    "kpi_shared_dedicated": _BY_OPERATOR,
    "vehicle_table_with_total": BundleMapping(
        "scope", [*_BY_OPERATOR.bundles, *_SEGMENT_BUNDLES, *_BAND_BUNDLES]
    ),
    "trip_grains": _BY_OPERATOR,
    "segment_grains": BundleMapping("segment", _SEGMENT_BUNDLES),
    "km_band_grains": BundleMapping("km_band", _BAND_BUNDLES),
    "redelivery_rate": _BY_OPERATOR,
    "delivery_counts": _BY_OPERATOR,
    "redelivery_by_carrier": _BY_OPERATOR,
    "redelivery_by_reason": _BY_OPERATOR,
    "redelivery_by_carrier_reason": _BY_OPERATOR,
    "redelivery_by_channel": _BY_OPERATOR,
    "redelivery_by_plate": _BY_OPERATOR,
    "redelivery_weight_band": _BY_OPERATOR,
    "plate_deliveries": _BY_OWN_OPERATOR,
    "geo_daily": _BY_OWN_OPERATOR,
    "fleet_utilisation": BundleMapping(None, ["fleet"]),
    "fleet_grains": BundleMapping(None, ["fleet"]),
    "fleet_table_with_total": BundleMapping(None, ["fleet"]),
    "dedicated_loads": BundleMapping(None, ["orders"]),
    "planned_deliveries": BundleMapping(None, ["orders"]),
    "pending_deliveries": BundleMapping(None, ["orders"]),
}

# Records are sorted by whichever group columns the table has. Within a period they are ranked by
# the first applicable rank expression, to match the order shown on the pages.
_GROUP_COLUMNS = ("subject", "dimension", "period", "day", "is_total")
_RANK_EXPRESSIONS = {
    "position": "position",
    "redeliveries": "-redeliveries",
    "offered": "-offered",
}

# The path of every record array, in document order.
SECTIONS = sorted(
    (
        f"{bundle}/{table}"
        for table, mapping in BUNDLE_MAPPINGS.items()
        for bundle in mapping.bundles
    ),
    key=lambda path: path.split("/"),
)


def report_json_document(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the main job, write its tables as one JSON document, and return the document's lines."""
    output = output or new_scratch_path(spark, "report_document")
    distribution_report_job(spark, folder, output, settings)
    return write_document(spark, output)


def write_document(spark: SparkSession, output: str) -> DataFrame:
    """Write ``document`` alongside the tables from a completed run of the main job."""
    lines = build_document_lines(
        spark, read_completed_tables(spark, output, JOB, BUNDLE_MAPPINGS)
    )
    lines.select("text").write.mode("overwrite").text(f"{output}/document")
    return lines


def build_document_lines(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ordered document lines as ``line_no``, ``section`` (records only) and ``text``."""
    delimiters = spark.range(1).select(
        F.posexplode(F.lit(_build_section_delimiters())).alias("section_no", "text")
    )
    lines = union_by_name(
        [
            delimiters,
            *(_serialize_records(name, tables[name]) for name in BUNDLE_MAPPINGS),
        ]
    )
    sort_keys = ["section_no", F.asc_nulls_first("is_record"), "group", "rank", "text"]
    numbered = number_rows(lines, sort_keys, "line_no")
    return project(
        with_group_aggregate(numbered, ["section_no"], opening="min(line_no)"),
        "line_no",
        section=F.when(F.col("is_record"), F.get(F.lit(SECTIONS), "section_no")),
        text="IF(line_no > opening + 1, ',' || text, text)",
    )


def _build_section_delimiters() -> list[str]:
    """Return the JSON fragment preceding each section's records, plus the closing fragment."""
    template: dict = {"generated_at": get_generation_time()}
    for section in SECTIONS:
        *bundle_path, table = section.split("/")
        node = template
        for key in bundle_path:
            node = node.setdefault(key, {})
        node[table] = [0]
    return json.dumps(template).replace("[0]", "[\n]").splitlines()


def _serialize_records(name: str, df: DataFrame) -> DataFrame:
    column, bundles = BUNDLE_MAPPINGS[name]
    section_indices = {
        bundle.split("/")[-1]: SECTIONS.index(f"{bundle}/{name}") for bundle in bundles
    }
    cases = " ".join(
        f"WHEN '{value}' THEN {index}" for value, index in section_indices.items()
    )
    section_no = (
        f"CASE {column} {cases} END" if column else str(*section_indices.values())
    )
    record = F.struct(*(field for field in df.columns if field != column))
    text = F.to_json(record, {"ignoreNullFields": "false"})
    group = F.concat_ws(
        " ", *(field for field in _GROUP_COLUMNS if field in df.columns)
    )
    rank = next(
        (expr for field, expr in _RANK_EXPRESSIONS.items() if field in df.columns), "0"
    )
    return project(
        df, section_no=section_no, is_record="true", group=group, rank=rank, text=text
    )
