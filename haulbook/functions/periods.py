"""Report periods. A period is a string: a day '2026-03-14', a month '2026-03', or 'all'."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_PERIODS = "all"

# Brazilian Portuguese month abbreviations.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)


def month_key(date_col: str | Column = "day") -> Column:
    """Format a date as its month period, 'yyyy-MM'."""
    return F.date_format(date_col, "yyyy-MM")


def month_label(date_col: str) -> Column:
    """Format a date as the month label used in reports, such as 'out/25'."""
    month_name = F.element_at(F.lit(list(MONTH_NAMES)), F.month(date_col))
    return F.concat(month_name, F.date_format(date_col, "/yy"))


def is_day() -> Column:
    """Check whether a row's period is a day."""
    return F.expr("length(period) = 10")


def is_month() -> Column:
    """Check whether a row's period is a month."""
    return F.expr("length(period) = 7")


def is_all_periods() -> Column:
    """Check whether a row covers all periods."""
    return F.expr(f"period = '{ALL_PERIODS}'")


def period_day() -> Column:
    """Return a row's period as a date, or null if the period is not a day."""
    return F.when(is_day(), F.expr("CAST(period AS DATE)"))


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Expand each date by ``before`` and ``after`` days and return the sorted, distinct dates."""
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-before, after + 1)
        }
    )


def get_month_periods(days: Iterable[date]) -> list[str]:
    """Return the sorted, distinct month periods of the given dates."""
    return sorted({f"{day:%Y-%m}" for day in days})


def is_in_days(days: Collection[date | str]) -> Column:
    """Check whether a row's day is one of ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return F.expr(f"day IN ({date_literals})" if days else "false")
