"""Test that small batches stay cheap regardless of store size and that jobs scan a source once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from haulbook.jobs.channels import ChannelLookup
from haulbook.jobs.distribution import distribution_report_job
from haulbook.staging.inputs import Inputs
from haulbook.streaming.matching import DepartureMatches
from haulbook.streaming.runner import read_landing_stream
from tests.support import configured, collect_sorted_rows, write_source
from tests.test_streaming import STREAMS

BATCH_ROWS = 20


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows shuffled and written by the stages that run inside the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        # Spark evicts skipped stages from the status store early, so the lookup can fail.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )


@pytest.mark.parametrize(
    "name",
    [
        "volume_cells",
        "departure_matches",
        "daily_delivery_counts",
        "daily_redelivery_counts",
    ],
)
def test_small_batch_shuffles_and_writes_few_rows_of_large_store(
    spark, data_root, tmp_path, name
):
    (make_processor, tables, get_static_inputs), folder = STREAMS[name], str(
        data_root / "sf0.1"
    )

    def ingest(batch_name: str, row_slice: slice) -> None:
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
            batch = pq.read_table(f"{folder}/{table}.parquet")[row_slice]
            pq.write_table(batch, tmp_path / table / f"{batch_name}.parquet")
        streams = [read_landing_stream(spark, str(tmp_path), table) for table in tables]
        processor = make_processor(spark, str(tmp_path / "store"))
        processor.start(
            *streams, *get_static_inputs(Inputs(spark, folder))
        ).awaitTermination()

    ingest("history", slice(-BATCH_ROWS))
    with rows_moved(spark) as metrics:
        ingest("batch", slice(-BATCH_ROWS, None))
    # Daily streams rewrite one or two months of aggregates: one row per day, operator and
    # monitored carrier.
    row_limit = 10 * BATCH_ROWS * len(tables) + 600 * name.startswith("daily")
    assert 0 < metrics["written"] < row_limit and metrics["shuffled"] < row_limit


def test_registry_merge_writes_only_upserted_rows(spark, data_root, tmp_path):
    registry_df = Inputs(spark, str(data_root / "sf0.1")).source("customer_registry")
    lookup = ChannelLookup(spark, str(tmp_path))
    lookup.merge(registry_df, load_no=1)
    initial_count = lookup.table.versions().count()
    with rows_moved(spark) as metrics:
        lookup.merge(registry_df.limit(BATCH_ROWS), load_no=2)
    assert metrics["written"] <= BATCH_ROWS and metrics["shuffled"] <= 4 * BATCH_ROWS
    assert lookup.table.versions().count() == initial_count > 10_000


def test_distribution_job_scans_invoices_and_occurrences_once(spark, inputs, plan_log):
    folder = inputs(invoices=[{}], occurrences=[{}])
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        distribution_report_job(spark, folder)
    plans = "".join(plan_log.take_new())
    for name in ("invoices", "occurrences"):
        assert plans.count(f"{folder}/{name}.parquet") == 1


def test_large_batch_shuffles_unmatched_departures_at_most_twice(
    spark, tmp_path, without_broadcast
):
    departures = [{"nff": invoice_no} for invoice_no in range(2000)]
    write_source(tmp_path / "invoices/0.parquet", "invoices", departures)
    write_source(tmp_path / "occurrences/0.parquet", "occurrences", [{"documento": 5}])
    matches = DepartureMatches(spark, str(tmp_path / "store"))

    def run_and_count_shuffled_rows() -> int:
        streams = [
            read_landing_stream(spark, str(tmp_path), t)
            for t in ("occurrences", "invoices")
        ]
        with rows_moved(spark) as metrics:
            matches.start(*streams).awaitTermination()
        return metrics["shuffled"]

    assert run_and_count_shuffled_rows() < 2.1 * len(departures)
    write_source(tmp_path / "occurrences/1.parquet", "occurrences", [{"documento": 6}])
    duplicates = [
        {"nff": 5, "row_no": 0, "placa": "won"},
        {"nff": 6, "row_no": 9999, "placa": "lost"},
    ]
    write_source(tmp_path / "invoices/1.parquet", "invoices", duplicates)
    assert run_and_count_shuffled_rows() < 1.1 * len(departures)
    assert collect_sorted_rows(matches.read(), "invoice_no", "plate") == [
        (5, "WON"),
        (6, "AAA0001"),
    ]
