"""Data quality checks on the sources, including the rows that reports drop or repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.exact import percent
from haulbook.operators.execution import materialize
from haulbook.operators.grouping import aggregate_balanced
from haulbook.operators.joins import join_lookups
from haulbook.operators.rollup import sum_by_keys, create_key_scaffold, merge_measures
from haulbook.operators.rows import aliased, project
from haulbook.reports.volume import VOLUME_SUM_COLUMNS
from haulbook.sources.rules import Rules
from haulbook.staging.customers import first_registrations
from haulbook.staging.volume import UNCODED_CARRIER_PREFIX, is_internal

KEPT = "kept"

_DAY_COLUMNS = {
    "invoices": "data_saida",
    "occurrences": "data_inclusao",
    "trips_b": "data_rota",
    "fleet_offered": "data_frota",
    "fleet_used": "data_frota",
    "manifests": "data_saida",
}


def internal_customers(dated_volume: DataFrame, rules: Rules) -> DataFrame:
    """Sum volume for listed internal customers (excluded) and prefix-only matches (included)."""
    normalized = dated_volume.withColumn("customer_name", F.upper("customer_name"))
    name = F.col("customer_name")
    is_listed = name.isin(*rules.internal_customers)
    prefixes = F.lit(list(rules.internal_prefixes)).cast("array<string>")
    is_candidate = is_listed | F.exists(
        prefixes, lambda prefix: name.startswith(prefix)
    )
    candidates = normalized.filter(is_candidate).withColumn("excluded", is_listed)
    return sum_by_keys(candidates, ["customer_name", "excluded"], VOLUME_SUM_COLUMNS)


def volume_issues(
    dated_volume: DataFrame, rules: Rules, internal_flag: Column | None = None
) -> DataFrame:
    """Report suspect customer codes, carriers and states with the number of invoices affected.

    Invalid codes are reported for every dated row; other issues only for rows included in the cube.
    ``internal_flag`` identifies internal transfers when the customer name has already been dropped.
    """
    in_cube = ~(is_internal(rules) if internal_flag is None else internal_flag)
    is_missing_code = F.col("carrier_key").startswith(UNCODED_CARRIER_PREFIX)
    checks = {
        "fractional_customer": ("customer_key", F.col("customer_key").contains(".")),
        "no_carrier_code": ("carrier_name", is_missing_code),
        "no_region": ("uf", in_cube & ~F.col("uf").isin(*rules.state_regions)),
        "shared_carrier_name": ("carrier_name", in_cube),
    }
    issue_columns = {
        issue: F.when(condition, F.col(column))
        for issue, (column, condition) in checks.items()
    }
    issues = (
        project(dated_volume, "carrier_key", "invoices", **issue_columns)
        .unpivot(["carrier_key", "invoices"], list(checks), "issue", "entry")
        .filter("entry IS NOT NULL")
    )
    per_carrier = sum_by_keys(issues, ["issue", "entry", "carrier_key"], ["invoices"])
    return (
        per_carrier.groupBy("issue", "entry")
        .agg(*aliased(invoices="sum(invoices)", carrier_keys="count(*)"))
        .filter("issue != 'shared_carrier_name' OR carrier_keys > 1")
        .drop("carrier_keys")
    )


def repeated_invoices(invoices: DataFrame) -> DataFrame:
    """Find groups of duplicate rows, ignoring ``row_no``, with their excess weight and value.

    Remarks can be thousands of characters long, so their SHA-256 hashes are shuffled instead.
    """
    group_keys = [name for name in invoices.columns if name != "row_no"]

    def to_partial_aggregates(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("observacao", F.sha2("observacao", 256))
        return project(hashed, *group_keys, first_row_no="row_no", copies="1L")

    def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
        aggregations = aliased(
            first_row_no="min(first_row_no)", copies="coalesce(sum(copies), 0)"
        )
        return partials.groupBy(*group_keys).agg(*aggregations)

    duplicates = aggregate_balanced(
        invoices, to_partial_aggregates, merge_partial_aggregates, group_keys, "nff"
    ).filter("copies > 1")
    extra_copies = F.expr("copies - 1")
    return project(
        duplicates,
        "first_row_no",
        company=cells.company_from_integer("empresa"),
        invoice_no="nff",
        day=cells.day("data_saida"),
        copies="copies",
        excess_weight=extra_copies * cells.double_amount("peso_bruto"),
        excess_value=extra_copies * cells.double_amount("valor_total"),
    )


def attribution_funnel(
    attributed_incidents: DataFrame, carrier_names: DataFrame, rules: Rules
) -> DataFrame:
    """Count each operator's redelivery incidents kept or dropped at each carrier attribution step."""
    flagged = project(
        attributed_incidents,
        "operator",
        "carrier_code",
        matched="gap_days IS NOT NULL",
        countable="day IS NOT NULL AND customer IS NOT NULL",
    )
    is_monitored = F.col("carrier_code").isin(rules.monitored_carriers)
    incident_counts = (
        flagged.groupBy(*flagged.columns)
        .count()
        .join(carrier_names, "carrier_code", "left")
        .withColumn("monitored", F.coalesce(is_monitored, F.lit(False)))
    )
    steps = {
        "selected": "true",
        "no_departure": "NOT matched",
        "filled": "NOT matched AND carrier_code IS NOT NULL",
        "no_carrier": "carrier_code IS NULL",
        "unknown_carrier": "carrier_code IS NOT NULL AND carrier_name IS NULL",
        "unmonitored": "NOT monitored",
        "uncountable": "monitored AND NOT countable",
        "kept": "monitored AND countable",
    }
    step_counts = {
        step: f"IF({condition}, count, 0)" for step, condition in steps.items()
    }
    scaffold = create_key_scaffold(
        attributed_incidents.sparkSession, operator=("a", "b")
    )
    return merge_measures(
        ["operator"], project(incident_counts, "operator", **step_counts), scaffold
    )


def departure_gaps(matched_incidents: DataFrame, window_days: int) -> DataFrame:
    """Count each operator's incidents by days since departure (null if no departure matched).

    The gap is negative if the invoice shipped after the incident was entered. ``typed_otherwise``
    counts incidents entered with a different carrier than the departure's. ``covered_pct`` is the
    cumulative share of incidents that a window of ``gap_days`` would match.
    """
    gaps = matched_incidents.groupBy("operator", "gap_days").agg(
        *aliased(
            occurrences="count(*)",
            typed_otherwise="count_if(typed_carrier != carrier_code)",
        )
    )
    operator_window = Window.partitionBy("operator")
    matchable_count = F.expr("IF(gap_days >= 0, occurrences, 0)")
    running_totals = gaps.withColumns(
        {
            "covered": F.sum(matchable_count).over(operator_window.orderBy("gap_days")),
            "entered": F.sum("occurrences").over(operator_window),
        }
    )
    return project(
        running_totals,
        *gaps.columns,
        in_window=f"coalesce(gap_days BETWEEN 0 AND {window_days}, false)",
        covered_pct=F.when(F.expr("gap_days >= 0"), percent("covered", "entered")),
    )


def low_volume_days(df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Find days on which a ``feed`` has less than half its baseline row count for that weekday.

    The baseline is the lower median over a date spine from the earliest to the latest day across
    all ``feeds``, so days missing from every feed are detected too.
    """
    count_exprs = {feed: f"count_if(feed = '{feed}')" for feed in feeds}
    observed_counts = materialize(
        df.filter("day IS NOT NULL").groupBy("day").agg(*aliased(**count_exprs))
    )
    date_spine = observed_counts.selectExpr(
        "explode(sequence(min(day), max(day))) AS day"
    )
    daily_counts = merge_measures(["day"], observed_counts, date_spine)
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_count)")
    baseline = lower_median.over(Window.partitionBy("feed", F.dayofweek("day")))
    with_baseline = daily_counts.unpivot(
        "day", list(feeds), "feed", "row_count"
    ).withColumn("usual_rows", baseline)
    return with_baseline.filter("2 * row_count < usual_rows")


def with_validation_outcome(source: str, df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each row's first rejection reason, or 'kept' if it is valid."""
    if source != "customer_registry":
        return df.withColumn("outcome", _rejection_reason(source).otherwise(KEPT))
    first_rows = project(first_registrations(df), "customer", first_row_no="row_no")
    with_customer = df.withColumn("customer", cells.code("cod_cliente"))
    outcome = (
        F.when(F.isnull("customer"), "bad_code")
        .when(F.expr("row_no > first_row_no"), "repeated_code")
        .otherwise(KEPT)
    )
    return project(
        join_lookups(with_customer, (first_rows, ["customer"])),
        *df.columns,
        outcome=outcome,
    )


def _rejection_reason(source: str) -> Column:
    if source == "trips":
        is_invalid_date = cells.day("data_rota").isNull()
        return F.when(F.isnull("id_viagem"), "no_id").when(is_invalid_date, "bad_date")
    if source in ("orders_dedicated", "orders_planned"):
        is_invalid_date = cells.day_or_serial("data_saida").isNull()
        return F.when(F.isnull("carro_n"), "no_car").when(is_invalid_date, "bad_date")
    if source == "orders_pending":
        is_missing_location = (cells.clean("municipio") == "") & (
            cells.clean("estado") == ""
        )
        return F.when(cells.clean("cliente") == "", "no_customer").when(
            is_missing_location, "no_place"
        )
    return F.when(cells.day(_DAY_COLUMNS[source]).isNull(), "bad_date")
