"""Ratios and threshold comparisons using exact decimal arithmetic.

Sums stay decimals until a report is published. Rounding is half away from zero and is applied
once, to the exact value, so floating-point error cannot affect a metric close to a threshold.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def narrow_decimal(expr: str) -> str:
    """Cast a sum to a lower precision so Spark can multiply and add it without losing scale."""
    return f"CAST({expr} AS DECIMAL(29, 9))"


def _safe_divide(
    numerator: str, denominator: str, factor: int, places: int | None, or_null: bool
) -> Column:
    if places is None:
        value = (
            f"{factor} * CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE)"
        )
    else:
        num = narrow_decimal(numerator)
        denom = narrow_decimal(denominator)
        adjusted = (
            f"({num} * {2 * factor * 10**places} + IF({num} < 0, -{denom}, {denom}))"
        )
        unscaled = f"({adjusted} - {adjusted} % ({denom} * 2)) / ({denom} * 2)"
        value = f"CAST({unscaled} AS DECIMAL(30, 0)) * {Decimal(1).scaleb(-places)}BD"
    return F.expr(f"IF({denominator} > 0, {value}, {'NULL' if or_null else 0})")


def ratio(
    numerator: str, denominator: str, places: int | None = None, or_null: bool = False
) -> Column:
    """Return ``numerator / denominator``, rounded to ``places`` decimal places if given.

    If the denominator is null or not positive, return 0, or null when ``or_null`` is set.
    """
    return _safe_divide(numerator, denominator, 1, places, or_null)


def percent(
    numerator: str, denominator: str, places: int | None = None, or_null: bool = False
) -> Column:
    """Return a percentage, with the same rounding and null handling as ``ratio``."""
    return _safe_divide(numerator, denominator, 100, places, or_null)


def meets_percent_threshold(
    numerator: str, denominator: str, threshold: int | Decimal
) -> Column:
    """Check that the denominator is positive and the percentage is at least ``threshold``."""
    return F.expr(
        f"{denominator} > 0 AND {narrow_decimal(numerator)} * 100 >= {narrow_decimal(denominator)} * {Decimal(threshold)}BD"
    )


def status_badge(is_good: Column, is_fair: Column) -> Column:
    """Return a row's status colour (green, yellow or red), or null for total rows."""
    colour = F.when(is_good, "green").when(is_fair, "yellow").otherwise("red")
    return F.when(F.expr("NOT is_total"), colour)


def published(report: DataFrame) -> DataFrame:
    """Cast a report's decimal columns to double for publishing."""
    return report.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in report.schema
        )
    )
