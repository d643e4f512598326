"""Deliveries, departures and carrier names derived from the invoice export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values
from haulbook.operators.grouping import aggregate_balanced
from haulbook.operators.rows import (
    first_per_key,
    project,
    with_computed_once,
    with_required_columns,
)
from haulbook.settings import Settings
from haulbook.sources.rules import Rules

# All invoices with the same operator, day and customer count as one delivery.
DELIVERY_KEY = ("operator", "day", "customer")

# Invoice numbers are reused, so the key must also include the company and customer.
INVOICE_KEY = ("company", "invoice_no", "customer")

# The same key for grouping and joining. Sorts are fastest with a high-cardinality first column.
INVOICE_NO_FIRST_KEY = ("invoice_no", "customer", "company")


def matches_company(company: str) -> Column:
    """Build a company filter on the raw integer column, allowing predicate pushdown."""
    is_integer = (
        company.removeprefix("-").isdecimal() and company == f"{int(company):02d}"
    )
    return F.expr(f"empresa = {int(company)}" if is_integer else "false")


def filter_operator_invoices(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Filter invoices to the two operators' companies."""
    return invoices.filter(
        matches_company(settings.company_a) | matches_company(settings.company_b)
    )


def with_parsed_codes(invoices: DataFrame) -> DataFrame:
    """Add ``day``, ``customer`` and ``carrier_code`` (null if invalid), unless already parsed."""
    if "carrier_code" in invoices.columns:
        return invoices
    return with_computed_once(
        invoices,
        day=cells.day("data_saida"),
        customer=cells.code("cod_cliente"),
        carrier_code=cells.code("transportadora"),
    )


def select_report_columns(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Select the columns used by the distribution reports, with codes parsed.

    Addresses and weights are only needed for the home state and are set to null elsewhere.
    """
    is_home_state = F.col("uf") == settings.home_state
    return project(
        with_parsed_codes(invoices),
        *("row_no", "empresa", "nff", "day", "customer", "carrier_code"),
        *("transportadora", "nome_transportadora", "placa", "uf"),
        **{
            name: F.when(is_home_state, F.col(name))
            for name in ("cidade", "cod_cep", "peso_bruto")
        },
    )


def _valid_shipments(invoices: DataFrame) -> DataFrame:
    """Return the rows with a valid day, customer code and carrier code."""
    is_valid = "day IS NOT NULL AND customer IS NOT NULL AND carrier_code IS NOT NULL"
    return with_parsed_codes(invoices).filter(is_valid)


def deliveries(invoices: DataFrame, rules: Rules, settings: Settings) -> DataFrame:
    """Return the home-state invoice rows that each operator shipped with a monitored carrier.

    Operator b also uses operator a's carriers, and its name for its own fleet differs from the
    export's. Duplicates are kept because reports count distinct (operator, day, customer) keys.
    """
    is_operator_a = matches_company(settings.company_a)
    is_operator_b = matches_company(settings.company_b)
    home_state_invoices = filter_operator_invoices(invoices, settings).filter(
        F.col("uf") == settings.home_state
    )
    carrier_code = F.col("carrier_code")
    name = F.col("nome_transportadora")
    is_monitored = carrier_code.isin(*rules.carriers_a) | (
        is_operator_b & carrier_code.isin(*rules.carriers_b)
    )
    return project(
        _valid_shipments(home_state_invoices).filter(is_monitored),
        "row_no",
        operator=F.when(is_operator_a, "a").otherwise("b"),
        day="day",
        customer="customer",
        carrier_code="carrier_code",
        carrier=F.when(is_operator_a, name).otherwise(
            map_values(name, rules.carrier_renames, name)
        ),
        plate=cells.plate("placa"),
        weight=cells.double_amount("peso_bruto"),
    )


def departure_rows(invoices: DataFrame) -> DataFrame:
    """Extract departures from the rows with a valid invoice key, day and carrier code."""
    return project(
        _valid_shipments(invoices.filter("empresa IS NOT NULL AND nff IS NOT NULL")),
        "customer",
        "day",
        "row_no",
        "carrier_code",
        company=cells.company_from_integer("empresa"),
        invoice_no="nff",
        plate=cells.plate("placa"),
    )


def first_departures(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of ``departure_rows``, keeping the first row per invoice and day."""
    deduplicated = first_per_key(rows, [*INVOICE_NO_FIRST_KEY, "day"])
    return deduplicated.select(*INVOICE_KEY, "day", "row_no", "carrier_code", "plate")


def departures(
    invoices: DataFrame, together: Sequence[str] = (*INVOICE_NO_FIRST_KEY, "day")
) -> DataFrame:
    """Return one row per invoice and departure day, with the first row's carrier and plate.

    A large export is repartitioned by the ``together`` columns, so a downstream step on the same
    keys needs no shuffle.
    """
    return aggregate_balanced(
        invoices, departure_rows, first_departures, together, "nff"
    )


def carrier_names(invoices: DataFrame) -> DataFrame:
    """Return the first name in the export for each carrier code.

    The export has few distinct (code, name) pairs, so they are deduplicated before parsing codes.
    """
    distinct_carriers = (
        invoices.filter("nome_transportadora IS NOT NULL")
        .groupBy("transportadora", "nome_transportadora")
        .agg(F.expr("min(row_no) AS row_no"))
    )
    parsed = with_required_columns(
        distinct_carriers, carrier_code=cells.code("transportadora")
    )
    names = project(
        parsed, "carrier_code", "row_no", carrier_name="nome_transportadora"
    )
    return first_per_key(names, ["carrier_code"]).drop("row_no")
