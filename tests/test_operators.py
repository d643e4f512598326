"""Test relational operators against brute-force results, with hot keys and without broadcasts."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.operators import execution
from haulbook.operators.asof import asof_join_backward
from haulbook.operators.components import connected_components
from haulbook.operators.execution import (
    materialize_with_days,
    run_concurrently,
    get_shared_folder,
)
from haulbook.operators.joins import join_lookups, prefilter_by_key
from haulbook.operators.least_squares import fit_per_group
from haulbook.operators.ranking import number_rows, number_within
from haulbook.operators.rollup import first_seen_depth
from haulbook.operators.rows import first_per_key
from tests.support import create_dataframe, collect_sorted_rows


def test_first_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 5, "late"), (1, 2, None), (2, 9, "only")]
    df = create_dataframe(spark, rows, "k int, row_no int, v string")
    assert collect_sorted_rows(first_per_key(df, ["k"])) == [
        (1, 2, None),
        (2, 9, "only"),
    ]


@pytest.mark.parametrize("window", [0, 7])
def test_asof_join_backward_matches_brute_force(spark, without_broadcast, window):
    rng = random.Random(window)

    def generate_rows(count: int) -> list[tuple]:
        start = date(2025, 12, 10)
        return [
            (rng.randint(1, 6), start + timedelta(rng.randint(0, 60)))
            for _ in range(count)
        ]

    events = generate_rows(300)
    history = sorted(set(generate_rows(40)))
    expected = set()
    for key, day in events:
        candidates = [
            past_day
            for k, past_day in history
            if k == key and 0 <= (day - past_day).days <= window
        ]
        if candidates:
            expected.add((key, day, (day - max(candidates)).days, str(max(candidates))))
    joined_df = asof_join_backward(
        create_dataframe(
            spark, [*events, (None, history[0][1]), (1, None)], "k int, day date"
        ),
        create_dataframe(spark, history, "k int, day date").withColumn(
            "label", F.expr("string(day)")
        ),
        ["k"],
        window,
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_join_lookups_spreads_hot_keys_across_partitions_and_preserves_rows(
    spark, without_broadcast
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id END AS k"
    skewed_df = spark.range(0, 6000, numPartitions=40).selectExpr(key_expr)
    lookup_df = spark.range(1, 6000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = join_lookups(skewed_df, (lookup_df, ["k"]))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "k", "left")
    )

    key_partitions = joined_df.select("k", F.spark_partition_id()).collect()
    for hot_key in (7, None):
        assert (
            max(
                Counter(
                    partition_id for k, partition_id in key_partitions if k == hot_key
                ).values()
            )
            < 1100
        )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, request):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter_by_key(df, "id", keys_df, "id").count() == 3
    request.getfixturevalue("without_broadcast")
    assert prefilter_by_key(df, "id", keys_df, "id").count() == 10


def test_observed_metrics_are_available_even_for_empty_input(spark):
    days_df = create_dataframe(
        spark, [(date(1900, 1, 1),), (None,), (date(2199, 12, 31),)] * 2, "day date"
    )
    materialized_df, days = materialize_with_days(days_df)
    assert (materialized_df.count(), days) == (
        6,
        [date(1900, 1, 1), date(2199, 12, 31)],
    )
    assert materialize_with_days(days_df.distinct().filter("year(day) = 2000"))[1] == []


def test_metrics_fall_back_to_materialized_rows_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "OBSERVATION_WAIT_SECONDS", 0)
    assert execution.materialize_with_metrics(spark.range(5), total="sum(id)")[1] == {
        "total": 10
    }


def test_row_numbers_are_consecutive_across_partitions_in_code_point_order(
    spark, without_broadcast
):
    words = [f"{letter}{n}" for letter in "aZé😀Ｚ" for n in range(120)]
    random.Random(0).shuffle(words)
    numbered_df = number_rows(
        create_dataframe(spark, zip(words), "word string"), ["word"], "n"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted((n, word) for word, n in numbered_df.collect()) == list(
        enumerate(sorted(words))
    )


def test_number_within_handles_groups_spanning_partitions(spark, without_broadcast):
    df = spark.range(900).selectExpr("IF(id % 9 = 0, id % 4, 1) AS g", "id")
    numbered_rows = number_within(df, ["g"], [F.desc("id")], "n", first=1).collect()
    for group in range(4):
        group_rows = sorted(
            (row for row in numbered_rows if row.g == group), key=lambda row: -row.id
        )
        assert [row.n for row in group_rows] == list(range(1, len(group_rows) + 1))


def test_first_seen_depth_counts_distinct_entities_at_every_rollup_level(spark):
    rng = random.Random(2)
    rows = {
        (rng.randint(1, 30), rng.choice("xy"), rng.choice("pqr")) for _ in range(90)
    }
    depth_df = create_dataframe(
        spark, rows, "entity int, state string, town string"
    ).withColumn("depth", first_seen_depth(["entity"], ["state", "town"]))
    depth_rows = depth_df.collect()
    for depth in range(3):
        expected = Counter(prefix[1:] for prefix in {row[: depth + 1] for row in rows})
        assert (
            Counter(row[1 : depth + 1] for row in depth_rows if row.depth <= depth)
            == expected
        )


def collect_components(spark, edges) -> list[list[int]]:
    labelled_df = connected_components(
        create_dataframe(spark, edges, "node bigint, other bigint")
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    return sorted(nodes for _, nodes in components_df.collect())


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    star_edges = [(2000, leaf) for leaf in range(2001, 2500)]
    edges = [*zip(chain, chain[1:]), *star_edges, (-5, -6), (-6, -5), (9000, 9000)]
    assert collect_components(spark, edges) == [
        [-6, -5],
        list(range(1000)),
        list(range(2000, 2500)),
    ]


def test_connected_components_works_without_broadcast(spark, without_broadcast):
    assert collect_components(spark, [(1, 2), (3, 2), (4, 3), (8, 9)]) == [
        [1, 2, 3, 4],
        [8, 9],
    ]


def test_least_squares_matches_numpy_including_collinear_features(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(1000, 9000, 40).round(2)
    z = rng.integers(1, 30, 40).astype(float)
    features = {"free": (x, z), "doubled": (x, 2 * x + 1), "constant": (x * 0 + 0.1, z)}
    y = 300 + 0.4 * x + 7 * z + rng.normal(0, 20, 40)
    rows = [
        (g, *map(float, row)) for g, (p, q) in features.items() for row in zip(p, q, y)
    ]
    rows += [("few", 1.0, 1.0, 10.0), ("few", 2.0, 5.0, 30.0)]
    df = create_dataframe(spark, rows, "g string, p double, q double, y double")
    fits = {
        row.g: row
        for row in fit_per_group(df, "g", ["p", "q"], "y", min_rows=3).collect()
    }

    for group, (p, q) in features.items():
        design_matrix = np.column_stack([np.ones(40), p, q])
        fit = fits[group]
        fitted = design_matrix @ [fit.intercept, fit.per_p, fit.per_q]
        assert fitted == pytest.approx(
            design_matrix @ np.linalg.lstsq(design_matrix, y)[0], rel=1e-9
        )
    assert (fits["few"].intercept, fits["few"].per_p, fits["few"].per_q) == (20, 0, 0)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))
