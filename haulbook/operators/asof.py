"""As-of joins on calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.rows import first_per_key, project


def asof_join_backward(
    events: DataFrame, history: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Match each event key and day to the latest ``history`` row up to ``max_gap_days`` earlier.

    ``history`` must have one row per key and day. The result contains the keys, the event's
    ``day``, ``gap_days`` and the other history columns. Unmatched events are dropped.

    Each distinct event is exploded into its candidate days, turning the range join into an
    equi-join. The history is then joined on the columns it was aggregated by, so it needs no extra
    shuffle, and each join key has at most ``max_gap_days + 1`` rows however skewed the source is.
    """
    candidates = (
        events.select(*keys, "day")
        .distinct()
        .withColumn("gap_days", F.explode(F.sequence(F.lit(0), F.lit(max_gap_days))))
        .withColumn("earlier_day", F.date_sub("day", "gap_days"))
        .hint(
            "merge"
        )  # Size estimates ignore the explode and would cause an oversized broadcast.
    )
    matches = candidates.join(
        history.withColumnRenamed("day", "earlier_day"), [*keys, "earlier_day"]
    )
    return first_per_key(matches.drop("earlier_day"), [*keys, "day"], order="gap_days")


def asof_join_with_forward_fallback(
    events: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``asof_join_backward`` with no gap limit, falling back to the next row if none precedes.

    ``gap_days`` is negative for a forward match. Both sides have one row per key and day, so the
    number of calendar days bounds the size of each window partition.
    """
    value_cols = [name for name in history.columns if name not in (*keys, "day")]
    event_days = events.select(*keys, "day").dropna().distinct()
    entries = project(history, *keys, "day", entry=F.struct("day", *value_cols))
    last_entry = F.last("entry", ignorenulls=True)
    window_by = Window.partitionBy(*keys).orderBy
    nearest = F.coalesce(
        last_entry.over(window_by("day")), last_entry.over(window_by(F.desc("day")))
    )
    timeline = event_days.unionByName(entries, allowMissingColumns=True).withColumn(
        "nearest", nearest
    )
    return project(
        timeline.filter("entry IS NULL AND nearest IS NOT NULL"),
        *(*keys, "day", *(f"nearest.{name}" for name in value_cols)),
        gap_days="datediff(day, nearest.day)",
    )
