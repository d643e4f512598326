"""DataFrame helpers for named projections, dropping unparseable rows and deduplicating by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(rows: DataFrame, *kept: str, **exprs: Column | str) -> DataFrame:
    """Select the ``kept`` columns, then one column per keyword; strings are parsed as SQL."""
    if all(isinstance(expr, str) for expr in exprs.values()):
        return rows.selectExpr(
            *kept, *(f"{expr} AS {name}" for name, expr in exprs.items())
        )
    return rows.select(*kept, *aliased(**exprs))


def aliased(**exprs: Column | str) -> list[Column]:
    """Return each expression aliased to its keyword, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def with_computed_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many filters and joins reference them.

    Catalyst copies a plain projection's expression into every filter above it. Those filters
    cannot be pushed through a generator, so the columns are added by inlining a single struct.
    """
    return rows.select("*", F.inline(F.array(F.struct(*aliased(**exprs)))))


def with_required_columns(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Like ``with_computed_once``, but drop rows where any of the new columns is null."""
    return with_computed_once(rows, **exprs).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in exprs)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order`` (must be unique per key).

    Uses an aggregate rather than a window so that hot keys are combined before the shuffle.
    """
    agg_exprs = {
        name: f"min_by({name}, {order})" for name in rows.columns if name not in keys
    }
    return rows.groupBy(*keys).agg(*aliased(**agg_exprs))
