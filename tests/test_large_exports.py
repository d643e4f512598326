"""Tests that the number of invoices per task stays bounded as the export grows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.catalog import QUERIES
from haulbook.statements import render_statement
from tests.support import (
    DEFAULT_ROWS,
    assert_matches_sql,
    configured,
    collect_sorted_rows,
)
from tests.test_batch_cost import rows_moved

INVOICE_COUNT = 100_000
SKEWED_ROW_COUNT = 200_000


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    """Write an export with each invoice twice on each of two days, and invoice 0 as a hot key."""
    export_dir = tmp_path_factory.mktemp("export")
    defaults = {name: F.lit(value) for name, value in DEFAULT_ROWS["invoices"].items()}
    overrides = {
        "row_no": F.col("id"),
        "nff": F.expr(f"IF(id < {4 * INVOICE_COUNT}, id DIV 4, 0)"),
        "data_saida": F.expr("IF(id % 2 = 0, '2026-03-10', '2026-03-13')"),
        "transportadora": F.expr("IF(id % 2 = 0, '100', '200')"),
        "observacao": F.lit(""),
    }
    invoices_df = (
        spark.range(4 * INVOICE_COUNT + SKEWED_ROW_COUNT)
        .withColumns(defaults | overrides)
        .drop("id")
    )
    invoices_df.write.parquet(str(export_dir / "invoices.parquet"))
    return str(export_dir)


@pytest.fixture(autouse=True)
def too_few_partitions(spark, without_broadcast):
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_duplicate_detection_runs_in_parallel_and_preaggregates_hot_key(spark, export):
    duplicates_df = QUERIES["repeated_invoices"](spark, export)
    with rows_moved(spark) as metrics:
        partition_sizes = count_rows_per_partition(duplicates_df)
    assert sum(partition_sizes) == 2 * INVOICE_COUNT and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)
    assert metrics["shuffled"] < 4 * INVOICE_COUNT + SKEWED_ROW_COUNT / 100
    assert collect_sorted_rows(
        duplicates_df.filter("invoice_no < 2"), "first_row_no", "copies"
    ) == [
        (0, 2 + SKEWED_ROW_COUNT // 2),
        (1, 2 + SKEWED_ROW_COUNT // 2),
        (4, 2),
        (5, 2),
    ]


def test_edge_case_duplicates_match_sql_when_repartitioned(spark, folders, monkeypatch):
    monkeypatch.setattr("haulbook.operators.grouping.ROWS_PER_TASK", 100)
    duplicates_df = QUERIES["repeated_invoices"](spark, folders["odd"])
    assert_matches_sql(
        duplicates_df, render_statement("repeated_invoices"), folders["odd"]
    )


def test_invoice_attempts_are_summarised_in_parallel_with_one_shuffle(spark, export):
    attempts_df = QUERIES["invoice_attempts"](spark, export)
    with rows_moved(spark) as metrics:
        partition_sizes = count_rows_per_partition(attempts_df)
    assert sum(partition_sizes) == INVOICE_COUNT and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )
    assert metrics["shuffled"] < 4 * INVOICE_COUNT + SKEWED_ROW_COUNT / 100
    assert collect_sorted_rows(attempts_df.drop("invoice_no").distinct()) == [
        ("09", 7, 2, date(2026, 3, 10), date(2026, 3, 13), 100, 200, 1, 3)
    ]


@pytest.mark.parametrize(
    "name", ["departures_dedup", "invoice_attempts", "asof_departure"]
)
def test_edge_case_departures_match_sql_when_repartitioned(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr("haulbook.operators.grouping.ROWS_PER_TASK", 100)
    assert_matches_sql(
        QUERIES[name](spark, folders["odd"]), render_statement(name), folders["odd"]
    )
