"""Delivery incidents and their attribution to a carrier and plate.

The manually entered carrier on an occurrence is often wrong, and an invoice is shipped again after
a failed delivery, sometimes with another carrier. Each occurrence is therefore attributed to its
invoice's nearest preceding departure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values
from haulbook.operators.asof import asof_join_backward
from haulbook.operators.joins import fits_broadcast, join_lookups, prefilter_by_key
from haulbook.operators.rows import project, with_computed_once
from haulbook.settings import Settings
from haulbook.sources.rules import Rules
from haulbook.staging.invoices import INVOICE_NO_FIRST_KEY, INVOICE_KEY, departures

OCCURRENCE_KEY = (*INVOICE_KEY, "day")


def parse_incidents(occurrences: DataFrame) -> DataFrame:
    """Parse every occurrence into typed columns. Any key column may be null."""
    keyed = with_computed_once(
        occurrences.withColumnRenamed("documento", "invoice_no"),
        company=cells.company("empresa"),
        customer=cells.code("cod_cliente"),
        day=cells.day("data_inclusao"),
    )
    return project(
        keyed,
        *OCCURRENCE_KEY,
        typed_carrier=cells.code("transp"),
        reason="IF(desc_just = '', 'N/A', desc_just)",
        weight=cells.double_amount("peso_liquido"),
    )


def redelivery_incidents(occurrences: DataFrame, settings: Settings) -> DataFrame:
    """Return both operators' home-state incidents with the redelivery motive."""
    filtered = occurrences.filter(
        (F.col("motivo") == settings.redelivery_motive)
        & (F.col("uf") == settings.home_state)
    )
    company = F.col("company")
    incidents = parse_incidents(filtered).filter(
        company.isin(settings.company_a, settings.company_b)
    )
    return incidents.withColumn(
        "operator", F.when(company == settings.company_a, "a").otherwise("b")
    )


def candidate_departures(incidents: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a superset of the departures that ``incidents`` could match."""
    return departures(prefilter_by_key(invoices, "nff", incidents, "invoice_no"))


def nearest_departures(
    incidents: DataFrame, departures_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per occurrence key that has a departure within the lookback window."""
    return asof_join_backward(
        incidents, departures_df, INVOICE_NO_FIRST_KEY, settings.departure_window_days
    )


def with_departure(
    incidents: DataFrame, departures_df: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``gap_days``, ``carrier_code`` and ``plate`` to every incident, matched or not."""
    joined = join_matches(
        incidents, nearest_departures(incidents, departures_df, settings)
    )
    return joined.fillna({"plate": cells.NO_PLATE})


def join_matches(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Left-join one match per occurrence key, skipping salting when ``incidents`` is small."""
    if fits_broadcast(incidents):
        return incidents.join(
            matches.drop("row_no"), [*INVOICE_NO_FIRST_KEY, "day"], "left"
        )
    return join_lookups(incidents, (matches.drop("row_no"), OCCURRENCE_KEY))


def with_carrier(
    incidents: DataFrame, departures_df: DataFrame, settings: Settings
) -> DataFrame:
    """Apply ``with_departure``, falling back to the manually entered carrier for unmatched rows."""
    joined = with_departure(incidents, departures_df, settings)
    return joined.withColumn(
        "carrier_code", F.coalesce("carrier_code", "typed_carrier")
    )


def redeliveries(
    attributed: DataFrame, carrier_names: DataFrame, rules: Rules
) -> DataFrame:
    """Return the ``with_carrier`` incidents that have a date, customer and monitored carrier."""
    is_monitored = F.col("carrier_code").isin(rules.monitored_carriers)
    eligible = attributed.filter(
        is_monitored & F.expr("day IS NOT NULL AND customer IS NOT NULL")
    )
    # Safe to broadcast: one row per monitored code, bounded by the size-checked rule lists.
    joined = eligible.join(
        F.broadcast(carrier_names.filter(is_monitored)), "carrier_code", "left"
    )
    name = F.expr("coalesce(carrier_name, 'COD ' || carrier_code)")
    return project(
        joined,
        "operator",
        "day",
        "customer",
        "invoice_no",
        "carrier_code",
        carrier=map_values(name, rules.carrier_renames, name),
        plate="plate",
        reason="reason",
        weight="weight",
    )
