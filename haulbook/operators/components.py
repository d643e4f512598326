"""Connected components of a graph of any diameter.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the node with the smallest hash among itself
and its neighbours. The graph shrinks by a constant factor each time, so even a long chain needs
only a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.operators.execution import materialize_as_table
from haulbook.operators.joins import join_lookups
from haulbook.operators.rows import aliased, project


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, the id of one member node.

    ``input_edges`` has the integer columns ``node`` and ``other`` and is treated as undirected.
    """
    edges = _clean_edges(
        input_edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    )
    contractions = []
    while not edges.isEmpty():
        leaders = materialize_as_table(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        other_leaders = project(leaders, other="node", other_leader="leader")
        edges_with_leaders = join_lookups(
            edges, (leaders, ["node"]), (other_leaders, ["other"])
        )
        edges = _clean_edges(
            project(edges_with_leaders, node="leader", other="other_leader")
        )

    if not contractions:
        return project(edges, "node", component="other")
    labels = project(contractions.pop(), "node", component="leader")
    for leaders in reversed(contractions):
        propagated = join_lookups(
            leaders, (labels.withColumnRenamed("node", "leader"), ["leader"])
        )
        labels = project(propagated, "node", component="coalesce(component, leader)")
    return materialize_as_table(labels)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize_as_table(edges.filter("node != other").distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash = f"xxhash64({seed}, node)"
    other_hash = f"xxhash64({seed}, other)"
    leader = f"IF(min({other_hash}) < {node_hash}, min_by(other, {other_hash}), node)"
    return edges.groupBy("node").agg(*aliased(leader=leader))
