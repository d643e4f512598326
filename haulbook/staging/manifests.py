"""Loads sent on dedicated vehicles, with their less-than-truckload (LTL) quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions import cells
from haulbook.functions.periods import month_key
from haulbook.operators.rows import project, with_required_columns

MANIFEST_AMOUNTS = (
    "invoices",
    "vehicles",
    "weight",
    "goods_value",
    "dedicated_cost",
    "ltl_cost",
)


def manifests(sheet: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse dated manifest lines with exact amounts. Subtotal rows have no date and are dropped."""
    return project(
        with_required_columns(sheet, day=cells.day("data_saida")),
        *passthrough_columns,
        "day",
        month_key=month_key(),
        manifest=cells.trimmed("num_romaneio", if_null=""),
        vehicle=cells.clean("modelo_veiculo"),
        city=cells.clean("cidade"),
        invoices=cells.amount("qtd_nf"),
        vehicles=cells.amount("qtd_veiculos"),
        weight=cells.amount("peso_bruto"),
        goods_value=cells.amount("valor_total_merc"),
        dedicated_cost=cells.amount("frete_dedicado"),
        ltl_cost=cells.amount("frete_fracionado"),
    )
