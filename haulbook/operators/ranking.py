"""Row numbering and ranking without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize
from haulbook.operators.rows import aliased, project

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def _sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, adding ``slice`` (partition id) and ``mark`` (consecutive within a partition).

    The result is materialized because recomputing the sort could change the partition boundaries.
    """
    id_cols = {"slice": F.spark_partition_id(), "mark": F.monotonically_increasing_id()}
    return materialize(df.orderBy(*order).withColumns(id_cols))


def _partition_extents(sorted_df: DataFrame, *group_cols: str) -> DataFrame:
    return sorted_df.groupBy(*group_cols, "slice").agg(
        *aliased(first_mark="min(mark)", size="count(*)")
    )


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Assign consecutive row numbers starting at 0. ``order`` must have no ties.

    Partition offsets are cumulative row counts, so only per-partition statistics are collected.
    """
    sorted_df = _sort_into_partitions(df, order)
    extents = sorted(_partition_extents(sorted_df).collect())
    offsets = [0] * (extents[-1].slice + 1 if extents else 1)
    start = 0
    for partition_id, first_id, row_count in extents:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = f"array({', '.join(f'{value}L' for value in offsets)})[slice]"
    return project(sorted_df, *df.columns, **{output_col: f"mark + {offset}"})


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    output_col: str,
    first: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting at ``first``.

    Groups may be of any size. Their per-partition offsets are broadcast, so ``group_cols`` must
    have bounded cardinality, such as periods or fixed labels.
    """
    sorted_df = _sort_into_partitions(df, [*group_cols, *order])
    running_count = F.sum("size").over(Window.partitionBy(*group_cols).orderBy("slice"))
    offset = running_count + F.expr(f"{first} - size - first_mark")
    offsets = project(
        _partition_extents(sorted_df, *group_cols), *group_cols, "slice", shift=offset
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), [*group_cols, "slice"])
    return project(with_offsets, *df.columns, **{output_col: "mark + shift"})
