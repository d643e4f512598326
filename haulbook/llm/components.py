"""Connected components for graphs that are already mostly stars, such as duplicate clusters.

Each iteration hooks every node to its smallest neighbour, moves its other edges to that neighbour
and shortcuts one level (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
components", 2019). Stars converge in one iteration, and a path graph in O(log n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.operators.execution import (
    materialize_as_table,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from haulbook.operators.joins import join_lookups
from haulbook.operators.rows import aliased, project


def find_connected_components(
    edges: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Reduce (``node``, ``other``) edges to one from each node to the smallest in its component.

    The smallest node of a component gets no row of its own. Each iteration is materialized with at
    most ``max_partitions`` partitions.
    """
    max_partitions = max_partitions or get_shuffle_partitions(edges.sparkSession)
    endpoints = project(edges, near="node", far="other")
    while True:
        graph, metrics = materialize_with_metrics(
            _build_edges_and_hooks(endpoints).coalesce(max_partitions),
            materialize_as_table,
            unsettled="count_if(is_unsettled)",
        )
        hooks = graph.filter("other IS NULL").select("node", "hook")
        if not metrics["unsettled"]:
            return hooks.withColumnRenamed("hook", "other")
        directed_edges = graph.filter("other IS NOT NULL").select("node", "other")
        neighbour_hooks = project(hooks, other="node", onward="hook")
        edges_with_hooks = join_lookups(
            directed_edges, (hooks, ["node"]), (neighbour_hooks, ["other"])
        )
        endpoints = project(
            edges_with_hooks,
            near="IF(other = hook, node, hook)",
            far="nvl(onward, other)",
        )


def _build_edges_and_hooks(endpoints: DataFrame) -> DataFrame:
    """Return distinct edges directed from larger to smaller node, plus a hook row per source node.

    A node's ``hook`` is its smallest neighbour. It has not converged (``is_unsettled``) if it has
    several outgoing edges, or both an outgoing and an incoming edge.
    """
    min_node = "least(near, far)"
    max_node = "greatest(near, far)"
    stacked = endpoints.filter("near != far").selectExpr(
        f"stack(2, {max_node}, {min_node}, {min_node}, NULL) AS (node, below)"
    )
    grouped = project(stacked, "*", other="below").groupingSets(
        [["node", "other"], ["node"]], "node", "other"
    )
    aggregates = aliased(
        hook="min(below)", is_unsettled="min(below) < max(below) OR any(below IS NULL)"
    )
    return grouped.agg(*aggregates).filter("hook IS NOT NULL")
