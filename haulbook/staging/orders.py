"""Dedicated, planned and pending order sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.operators.rows import project, with_required_columns


def parse_vehicle_orders(sheet: DataFrame) -> DataFrame:
    """Parse orders with a car and a date. '3', '03' and '3.0' normalise to the same car number."""
    orders = with_required_columns(
        sheet.filter("carro_n IS NOT NULL"), day=cells.day_or_serial("data_saida")
    )
    return project(
        orders,
        "row_no",
        "day",
        car=F.coalesce(cells.number_text("carro_n"), cells.clean("carro_n")),
        customer_name=cells.clean("razao_social"),
        city=cells.clean("cidade"),
        uf=cells.clean("uf"),
        weight=cells.amount("peso_kg"),
    )


def pending_deliveries(sheet: DataFrame) -> DataFrame:
    """Parse unrouted deliveries, dropping footer rows, which have a numeric name and no location."""
    parsed = project(
        sheet,
        customer_name=cells.clean("cliente"),
        city=cells.clean("municipio"),
        uf=cells.clean("estado"),
        weight=F.round(cells.brazilian_amount("entrega_peso"), 2),
    )
    return parsed.filter("customer_name != '' AND (city != '' OR uf != '')")
