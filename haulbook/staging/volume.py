"""The full invoice export, normalised for national volume reporting.

Each row is one invoice. Rows are not deduplicated, so that totals reconcile with the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values
from haulbook.operators.rows import project, with_required_columns
from haulbook.sources.rules import Rules

VOLUME_COLUMNS = (
    "empresa",
    "data_saida",
    "cod_cliente",
    "nome_cliente",
    "uf",
    "cidade",
    "transportadora",
    "nome_transportadora",
    "peso_bruto",
    "valor_total",
)

# Placeholders for values missing from the export.
NO_CARRIER = "(SEM TRANSPORTADORA)"
NO_NAME = "(SEM NOME)"
NO_STATE = "--"
NO_CITY = "(SEM CIDADE)"
NO_REGION = "(SEM REGIÃO)"
UNCODED_CARRIER_PREFIX = "S/"


def dated_invoices(invoices: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalise all dated rows, including internal transfers, and fill nulls with defaults."""
    carrier_name = cells.trimmed("nome_transportadora", if_null=NO_CARRIER)
    return project(
        with_required_columns(invoices, day=cells.day("data_saida")),
        *passthrough_columns,
        "day",
        company=F.coalesce(cells.company_from_integer("empresa"), F.lit("")),
        carrier_key=F.coalesce(
            cells.code("transportadora").cast("string"),
            F.concat(F.lit(UNCODED_CARRIER_PREFIX), carrier_name),
        ),
        carrier_name=carrier_name,
        customer_key=F.coalesce(cells.number_text("cod_cliente"), F.lit("")),
        customer_name=cells.trimmed("nome_cliente", if_null=NO_NAME),
        uf=cells.trimmed("uf", if_null=NO_STATE),
        city=cells.trimmed("cidade", if_null=NO_CITY),
        invoices="1L",
        weight=cells.double_amount("peso_bruto"),
        goods_value=cells.double_amount("valor_total"),
    )


def volume(invoices: DataFrame, rules: Rules, *passthrough_columns: str) -> DataFrame:
    """Return dated invoices, excluding internal transfers."""
    return dated_invoices(invoices, *passthrough_columns).filter(~is_internal(rules))


def is_internal(rules: Rules) -> Column:
    """Return whether a row's customer is an internal business unit."""
    return F.upper("customer_name").isin(*rules.internal_customers)


def region(rules: Rules) -> Column:
    """Map a row's state to its region."""
    return map_values(F.col("uf"), rules.state_regions, F.lit(NO_REGION))
