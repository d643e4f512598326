"""Match occurrences to departures when both arrive as streams, in any order.

A stream-stream join cannot retract a match when a better departure arrives, and without a watermark
its state would grow unbounded. Both sides are therefore stored in tables partitioned by month. New
departures are matched to both new and stored keys, and new keys to previously stored departures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.periods import expand_days
from haulbook.jobs.matches import (
    MatchStore,
    build_unmatched_placeholders,
    get_occurrence_keys,
)
from haulbook.operators.asof import asof_join_with_forward_fallback
from haulbook.operators.execution import materialize_as_table, materialize_with_metrics
from haulbook.operators.joins import prefilter_by_key
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import first_per_key, project
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.invoices import (
    INVOICE_NO_FIRST_KEY,
    departure_rows,
    first_departures,
)
from haulbook.staging.occurrences import OCCURRENCE_KEY, parse_incidents
from haulbook.streaming.batch_log import BatchLog
from haulbook.streaming.runner import start_stream

DEPARTURE_SCHEMA = (
    "company string, invoice_no bigint, customer bigint, day date, row_no bigint, "
    "carrier_code bigint, plate string"
)


class DepartureMatches:
    """The nearest preceding departure for every occurrence key seen so far."""

    def __init__(
        self, spark: SparkSession, store: str, settings: Settings = DEFAULTS
    ) -> None:
        self.store = store
        self.window = settings.departure_window_days
        self.matches = MatchStore(spark, store, settings)
        self.departures = BatchLog(spark, f"{store}/departures", DEPARTURE_SCHEMA)

    def read(self) -> DataFrame:
        """Read the keys matched to a departure as of the last completed batch."""
        return project(
            self.matches.read().filter("gap_days IS NOT NULL"),
            *OCCURRENCE_KEY,
            departure_day="date_sub(day, gap_days)",
            carrier_code="carrier_code",
            plate="plate",
        )

    def start(
        self, occurrences: DataFrame, invoices: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the union of both streams. Only departure rows have a carrier code."""
        stream = union_by_name(
            [
                get_occurrence_keys(parse_incidents(occurrences)),
                departure_rows(invoices),
            ]
        )
        return start_stream(stream, self._match, self.store, every)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        is_departure = F.col("carrier_code").isNotNull()
        flagged = batch_df.withColumn("is_departure", is_departure)
        deduplicated, days = materialize_with_metrics(
            first_per_key(flagged, [*INVOICE_NO_FIRST_KEY, "day", "is_departure"]),
            materialize_as_table,
            departed="collect_set(IF(is_departure, day, NULL))",
            entered="collect_set(IF(is_departure, NULL, day))",
        )
        new_departures = deduplicated.filter(is_departure).drop("is_departure")
        new_keys = get_occurrence_keys(deduplicated.filter(~is_departure))
        self.departures.append(new_departures, batch_id, regroup=False)

        stored_departures = self.departures.on(
            expand_days(days["entered"], self.window), before_batch=batch_id
        )
        candidates = prefilter_by_key(
            stored_departures, "invoice_no", new_keys, "invoice_no"
        )
        stored_keys = get_occurrence_keys(
            self.matches.reachable_from(new_departures, days["departed"])
        )
        matches = union_by_name(
            [
                _match_nearest_departures(new_keys, candidates),
                _match_nearest_departures(
                    union_by_name([new_keys, stored_keys]), new_departures
                ),
            ]
        )
        in_window = matches.filter(f"gap_days BETWEEN 0 AND {self.window}")
        self.matches.keep_best(
            union_by_name([in_window, build_unmatched_placeholders(new_keys)])
        )


def _match_nearest_departures(keys: DataFrame, departures_df: DataFrame) -> DataFrame:
    """Find each key's nearest departure, dropping unrelated invoices after a single shuffle.

    The semi join partitions departures by invoice, so deduplicating by day needs no extra shuffle.
    """
    candidates = departures_df.join(
        keys.select(*INVOICE_NO_FIRST_KEY).hint("merge"),
        list(INVOICE_NO_FIRST_KEY),
        "left_semi",
    )
    return asof_join_with_forward_fallback(
        keys, first_departures(candidates), INVOICE_NO_FIRST_KEY
    )
