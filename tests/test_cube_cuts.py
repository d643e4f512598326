"""Test that rollups of the stored cube are exact for every dimension and shuffle few rows."""

from __future__ import annotations

import pytest

from haulbook.jobs.volume import query_cube, volume_encoded
from haulbook.statements import render_statement
from tests.support import (
    assert_same_rows,
    configured,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.test_batch_cost import rows_moved


@pytest.fixture(scope="module")
def odd_cube(spark, folders, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("cube"))
    volume_encoded(spark, folders["odd"], output)
    return output


def test_rollup_avoids_location_scan_and_per_level_shuffle(spark, inputs, tmp_path):
    rows = [
        {"cod_cliente": str(customer), "data_saida": f"2026-03-{day:02}"}
        for customer in range(100)
        for day in range(1, 31)
    ]
    output = str(tmp_path / "out")
    volume_encoded(spark, inputs(invoices=rows), output)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}), rows_moved(
        spark
    ) as metrics:
        rollup_df = query_cube(spark, output, ["carrier_key", "uf"])
        actual = [
            (row.depth, row.deliveries, row.customers)
            for row in sorted(rollup_df.collect())
        ]
    assert actual == [(depth, 3000, 100) for depth in range(3)]
    assert metrics["shuffled"] < 2.5 * len(rows)
    assert not [path for path in rollup_df.inputFiles() if "volume_locations" in path]


@pytest.mark.parametrize(
    "by", [("region", "city", "customer_name"), ("company", "customer_key", "day")]
)
def test_distinct_counts_are_recomputed_at_each_rollup_level(
    spark, folders, odd_cube, by
):
    expected = []
    for depth in range(len(by) + 1):
        labels = [
            f"{name}::VARCHAR" if n < depth else "'TOTAL'" for n, name in enumerate(by)
        ]
        expected += run_duckdb_query(
            f"""SELECT {depth}, {", ".join(labels)}, sum(invoices),
                count(DISTINCT (day, customer_key, carrier_key)), count(DISTINCT customer_key)
            FROM ({render_statement("national_volume_job")}) GROUP BY ALL""",
            folders["odd"],
        )
    rollup_df = query_cube(spark, odd_cube, by).drop("weight", "goods_value")
    assert_same_rows(collect_sorted_rows(rollup_df), expected)
