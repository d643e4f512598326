"""Persistent occurrence-to-departure matches, restated for late-arriving invoice rows.

An occurrence matches the departure with the smallest gap, with ties broken by lowest row number.
Taking a minimum is order-independent and idempotent, so late departures only need to be compared
with the stored match, never with previously discarded candidates.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.cells import NO_PLATE
from haulbook.functions.periods import (
    expand_days,
    is_in_days,
    month_key,
    get_month_periods,
)
from haulbook.operators.execution import materialize, materialize_with_days
from haulbook.operators.joins import prefilter_by_key
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import first_per_key, project
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.merging import MergeOnReadTable, UpsertTable
from haulbook.staging.invoices import INVOICE_NO_FIRST_KEY, departures
from haulbook.staging.occurrences import (
    OCCURRENCE_KEY,
    candidate_departures,
    parse_incidents,
    nearest_departures,
)

MATCH_SCHEMA = (
    "company string, invoice_no bigint, customer bigint, day date, gap_days int, row_no bigint, "
    "carrier_code bigint, plate string, month_key string"
)
_MATCH_KEY = (*INVOICE_NO_FIRST_KEY, "day")
_ATTRIBUTION_COLUMNS = ("gap_days", "carrier_code", "plate")
_MATCH_SORT_KEY = "struct(gap_days IS NULL, gap_days, row_no)"


def get_occurrence_keys(incidents: DataFrame) -> DataFrame:
    """Return each incident's key, dropping keys with nulls because they can never match."""
    return incidents.select(*OCCURRENCE_KEY).dropna()


def build_unmatched_placeholders(keys: DataFrame) -> DataFrame:
    """Build placeholder rows that keep keys in the store until a matching departure arrives."""
    return keys.withColumn("plate", F.lit(NO_PLATE))


class MatchStore:
    """Table of the current best departure for each occurrence key, partitioned by month."""

    def __init__(
        self, spark: SparkSession, store: str, settings: Settings = DEFAULTS
    ) -> None:
        base_table = UpsertTable(
            spark, f"{store}/matches", MATCH_SCHEMA, partition="month_key"
        )
        self.table = MergeOnReadTable(base_table, _merge_keep_best_match)
        self.settings = settings

    def read(self) -> DataFrame:
        """Return all keys, matched or not, with ``gap_days``, ``carrier_code`` and ``plate``."""
        return self.table.read().select(*OCCURRENCE_KEY, *_ATTRIBUTION_COLUMNS)

    def reachable_from(
        self, departure_df: DataFrame, departure_days: Iterable[date]
    ) -> DataFrame:
        """Return all stored versions of the keys that departures on these days could match."""
        days = expand_days(departure_days, after=self.settings.departure_window_days)
        versions_in_window = self.table.versions(get_month_periods(days)).filter(
            is_in_days(days)
        )
        return prefilter_by_key(
            versions_in_window, "invoice_no", departure_df, "invoice_no"
        )

    def keep_best(self, candidates: DataFrame) -> None:
        """Upsert each key's best candidate. A stored match is replaced only by a better one."""
        best_matches = first_per_key(candidates, _MATCH_KEY, _MATCH_SORT_KEY)
        self.table.merge(best_matches.withColumn("month_key", month_key()))

    def enter(self, occurrences: DataFrame, invoices: DataFrame) -> None:
        """Match occurrences against the invoice rows received so far and upsert the results."""
        incidents = parse_incidents(occurrences)
        keys = get_occurrence_keys(incidents)
        matches = nearest_departures(
            keys, candidate_departures(incidents, invoices), self.settings
        )
        self.keep_best(union_by_name([matches, build_unmatched_placeholders(keys)]))

    def restate(self, late_invoices: DataFrame) -> DataFrame:
        """Apply late invoice rows, and return the old and new values of each match that changed."""
        departure_df, days = materialize_with_days(departures(late_invoices))
        stored = first_per_key(
            self.reachable_from(departure_df, days), _MATCH_KEY, _MATCH_SORT_KEY
        )
        candidates = nearest_departures(stored, departure_df, self.settings)
        old_columns = {f"old_{name}": name for name in _ATTRIBUTION_COLUMNS}
        updates = materialize(
            project(stored, *OCCURRENCE_KEY, **old_columns, old_rank=_MATCH_SORT_KEY)
            .join(candidates, list(_MATCH_KEY))
            .filter(f"{_MATCH_SORT_KEY} < old_rank")
        )
        self.keep_best(updates.select(*candidates.columns))
        has_changed = " OR ".join(
            f"old_{name} IS DISTINCT FROM {name}" for name in _ATTRIBUTION_COLUMNS
        )
        new_columns = {f"new_{name}": name for name in _ATTRIBUTION_COLUMNS}
        return project(
            updates.filter(has_changed), *OCCURRENCE_KEY, *old_columns, **new_columns
        )


def _merge_keep_best_match(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    return first_per_key(
        stored.unionByName(candidates), [*_MATCH_KEY, "month_key"], _MATCH_SORT_KEY
    )
