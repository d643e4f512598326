"""Vehicles offered by carriers and vehicles used."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions import cells
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import project, with_required_columns

FLEET_COUNTS = ("offered", "used")


def parse_vehicles(sheet: DataFrame, count_column: str) -> DataFrame:
    """Parse dated vehicle rows, setting ``count_column`` to 1. Duplicates are separate vehicles."""
    return project(
        with_required_columns(sheet, day=cells.day("data_frota")),
        "day",
        carrier="transportadora",
        vehicle=cells.clean("veiculo"),
        **{name: "1L" if name == count_column else "0L" for name in FLEET_COUNTS},
    )


def fleet(offered: DataFrame, used: DataFrame) -> DataFrame:
    """Union offered and used vehicles so that a single aggregation can compare them."""
    return union_by_name(
        [parse_vehicles(offered, "offered"), parse_vehicles(used, "used")]
    )
