"""Tests for the query plan properties needed to scale to large, skewed data."""

from __future__ import annotations

import re

import pytest

from haulbook.catalog import QUERIES
from haulbook.statements import render_statement
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    run_checks_concurrently,
    configured,
)

# Queries that choose between a broadcast and a salted join, or assign row numbers across partitions.
SIZE_DEPENDENT_QUERIES = (
    "stage_deliveries",
    "asof_departure",
    "redelivery_base",
    "redelivery_by_plate",
    "national_volume_job",
    "volume_encoded",
    "dq_source_rows",
    "customer_redelivery_episodes",
    "customer_identity_groups",
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders["odd"]), render_statement(name), folders["odd"]
        )

    yield from run_checks_concurrently(request, compare_with_sql)


@pytest.fixture
def plan_of(spark, folders):
    def get_physical_plan(name: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            result_df = QUERIES[name](spark, folders["sample"])
            return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    ["redelivery_by_channel", "trip_grains", "volume_deliveries", "invoice_attempts"],
)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition_stages(plan_of, name):
    forbidden = "EvalPython|InPandas|CartesianProduct|NestedLoopJoin|SinglePartition"
    assert not re.search(forbidden, plan_of(name))


def test_unbounded_tables_are_not_broadcast_unconditionally(plan_of):
    assert "Broadcast" not in plan_of("stage_deliveries") + plan_of("asof_departure")


def test_state_company_and_motive_filters_are_pushed_down(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: \[.*?\]", plan_of("redelivery_rate"))
    )
    for expected in ("EqualTo(uf,SP)", "EqualTo(empresa,9)", "EqualTo(motivo,2014)"):
        assert expected in pushed_filters


def test_unused_columns_are_pruned(plan_of):
    read_schemas = " ".join(re.findall(r"ReadSchema: \S+", plan_of("redelivery_rate")))
    assert not re.search("observacao|placa|peso|nome_|cidade|desc_just", read_schemas)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_carrier_reasons"))


@pytest.mark.parametrize(
    "name",
    [
        "stage_volume",
        "stage_deliveries",
        "redelivery_by_carrier",
        "dq_volume",
        "trip_kpis",
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, folders, capsys, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, folders["sample"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES
