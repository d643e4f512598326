"""Tests that streaming and batch results match on the same input, including after crash recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulbook.staging.inputs import Inputs
from haulbook.statements import render_statement
from haulbook.streaming.cube import VolumeCube
from haulbook.streaming.daily import FleetUtilisation, TripMetrics
from haulbook.streaming.distinct import DeliveryCounts, RedeliveryCounts
from haulbook.streaming.matching import DepartureMatches
from haulbook.streaming.runner import read_landing_stream
from tests.support import (
    assert_matches_sql,
    run_checks_concurrently,
    collect_sorted_rows,
    inject_crash,
    write_source,
)

# Reference SQL statement name -> (streaming job class, source tables, static argument factory).
STREAMS = {
    "daily_trip_figures": (TripMetrics, ["trips", "trips_b"], lambda static_inputs: []),
    "daily_fleet_use": (
        FleetUtilisation,
        ["fleet_offered", "fleet_used"],
        lambda static_inputs: [],
    ),
    "daily_delivery_counts": (
        DeliveryCounts,
        ["invoices"],
        lambda static_inputs: [static_inputs.rules],
    ),
    "daily_redelivery_counts": (
        RedeliveryCounts,
        ["occurrences"],
        lambda static_inputs: [static_inputs.source("invoices"), static_inputs.rules],
    ),
    "volume_cells": (
        VolumeCube,
        ["invoices"],
        lambda static_inputs: [static_inputs.rules],
    ),
    "departure_matches": (
        DepartureMatches,
        ["occurrences", "invoices"],
        lambda static_inputs: [],
    ),
}
NUM_BATCHES = 3


def write_landing_batch(
    folder: str, landing_dir: Path, table: str, batch_index: int
) -> None:
    rows = pq.read_table(f"{folder}/{table}.parquet")
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows[batch_index::NUM_BATCHES], landing_dir / table / f"{batch_index}.parquet"
    )


@pytest.fixture(scope="module")
def replays(request, spark, folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    folder = folders["odd"]

    def check_crash_recovery(name: str) -> None:
        job_class, tables, get_static_args = STREAMS[name]
        landing_dir = root / name / "landing"
        store_dir = str(root / name / "store")

        def run_job(job) -> None:
            streams = [
                read_landing_stream(spark, str(landing_dir), table, 1)
                for table in tables
            ]
            job.start(
                *streams, *get_static_args(Inputs(spark, folder))
            ).awaitTermination()

        for table in tables:
            write_landing_batch(folder, landing_dir, table, 0)
        run_job(job_class(spark, store_dir))

        for table in tables:
            for batch_index in range(1, NUM_BATCHES):
                write_landing_batch(folder, landing_dir, table, batch_index)
        failing_job = job_class(spark, store_dir)
        target_table = (
            failing_job.matches.table
            if job_class is DepartureMatches
            else failing_job.table
        )
        with inject_crash(target_table, "merge", after=True), pytest.raises(
            StreamingQueryException
        ):
            run_job(failing_job)

        resumed_job = job_class(spark, store_dir)
        run_job(resumed_job)
        assert_matches_sql(resumed_job.read(), render_statement(name), folder)

    yield from run_checks_concurrently(request, check_crash_recovery)


def test_late_arriving_departure_updates_match_across_month_boundary(spark, tmp_path):
    matches = DepartureMatches(spark, str(tmp_path / "store"))
    occurrence = {"data_inclusao": "2026-03-02"}
    write_source(tmp_path / "occurrences/0.parquet", "occurrences", [occurrence])
    batches = [
        ({"row_no": 5, "data_saida": "2026-02-23", "placa": "far"}, "FAR"),
        ({"row_no": 7, "data_saida": "2026-02-28", "placa": "near"}, "NEAR"),
        ({"row_no": 6, "data_saida": "2026-02-28", "placa": "first"}, "FIRST"),
    ]
    for batch_index, (row, expected_plate) in enumerate(batches):
        write_source(tmp_path / f"invoices/{batch_index}.parquet", "invoices", [row])
        streams = [
            read_landing_stream(spark, str(tmp_path), t)
            for t in ("occurrences", "invoices")
        ]
        matches.start(*streams).awaitTermination()
        assert collect_sorted_rows(matches.read(), "plate") == [(expected_plate,)]
