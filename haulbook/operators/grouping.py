"""High-cardinality aggregation with a bounded amount of data per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from haulbook.operators.joins import fits_broadcast, build_hot_key_predicates

ROWS_PER_TASK = 300_000

Transform = Callable[[DataFrame], DataFrame]


def aggregate_balanced(
    source: DataFrame,
    prepare: Transform,
    aggregate: Transform,
    partition_cols: Sequence[str],
    skew_col: str,
) -> DataFrame:
    """Compute ``aggregate(prepare(source))`` with one task per ``ROWS_PER_TASK`` source rows.

    A plain aggregation holds every key of an input split, then every key of a shuffle partition.
    This repartitions by ``partition_cols`` (some or all of the grouping key) before aggregating.
    Only rows with a hot value of ``skew_col``, a source column in the grouping key, are also
    pre-aggregated before the shuffle, so ``aggregate`` must accept its own output.
    """
    prepared = prepare(source)
    num_tasks = (
        1 if fits_broadcast(prepared) else math.ceil(source.count() / ROWS_PER_TASK)
    )
    if num_tasks <= 1:
        return aggregate(prepared)
    (is_hot,) = build_hot_key_predicates(source, [[skew_col]])
    balanced = prepare(source.filter(~is_hot)).unionByName(
        aggregate(prepare(source.filter(is_hot)))
    )
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    return aggregate(balanced.repartition(max(num_tasks, parallelism), *partition_cols))
