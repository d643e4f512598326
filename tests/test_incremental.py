"""Tests for incremental loads, including crash recovery and idempotent retries."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from haulbook.jobs import refresh
from haulbook.jobs.channels import ChannelLookup
from haulbook.jobs.matches import MatchStore
from haulbook.jobs.revisions import ScheduleVersions
from haulbook.sources import merging
from haulbook.sources.files import Journal
from haulbook.sources.merging import MergeOnReadTable, UpsertTable, make_additive_merge
from haulbook.sources.rules import Rules
from haulbook.staging.inputs import Inputs
from haulbook.staging.volume import VOLUME_COLUMNS
from haulbook.statements import render_statement
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    create_dataframe,
    collect_sorted_rows,
    inject_crash,
    write_source,
)


def get_part_file_mtimes(folder: Path) -> dict[str, int]:
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.last() is None
    for number in range(12):
        journal.append({"number": number, "text": "ã"})
        assert journal.last() == {"number": number, "text": "ã"}


@pytest.fixture
def sums(spark, tmp_path):
    """Return a table with one row in each of two partitions and an additive merge helper."""
    schema = "k int, n bigint, part string"
    table = UpsertTable(spark, str(tmp_path / "sums"), schema, "part")

    def merge_batch(batch_id: int, *rows: tuple) -> None:
        table.merge(
            create_dataframe(spark, rows, schema),
            make_additive_merge(["k", "part"]),
            batch_id,
        )

    merge_batch(0, (1, 1, "x"), (2, 1, "y"))
    return table, merge_batch


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(
    sums, tmp_path
):
    table, merge_batch = sums
    mtimes_before = get_part_file_mtimes(tmp_path / "sums/part=y")
    merge_batch(1, (1, 10, "x"), (3, 5, "z"))
    merge_batch(1, (1, 10, "x"), (3, 5, "z"))
    merge_batch(2)
    assert collect_sorted_rows(table.read()) == [(1, 11, "x"), (2, 1, "y"), (3, 5, "z")]
    assert (
        mtimes_before
        and get_part_file_mtimes(tmp_path / "sums/part=y") == mtimes_before
    )


@pytest.mark.parametrize(
    ("owner", "step", "after", "visible"),
    [
        (merging, "replace_partitions", False, 1),
        (merging, "replace_partitions", True, 1),
        (Journal, "append", True, 11),
    ],
)
def test_interrupted_merge_is_atomic_and_retry_is_idempotent(
    sums, owner, step, after, visible
):
    table, merge_batch = sums
    with inject_crash(owner, step, after), pytest.raises(SimulatedCrash):
        merge_batch(1, (1, 10, "x"))
    assert collect_sorted_rows(table.read()) == [(1, visible, "x"), (2, 1, "y")]
    merge_batch(1, (1, 10, "x"))
    assert collect_sorted_rows(table.read()) == [(1, 11, "x"), (2, 1, "y")]


def test_uncommitted_files_from_interrupted_merge_are_never_read(sums, tmp_path):
    table, merge_batch = sums
    committed_files = get_part_file_mtimes(tmp_path / "sums")
    with inject_crash(merging, "replace_partitions", after=True), pytest.raises(
        SimulatedCrash
    ):
        merge_batch(1, (1, 10, "x"), (3, 5, "z"))
    uncommitted_files = (
        get_part_file_mtimes(tmp_path / "sums").keys() - committed_files.keys()
    )
    assert uncommitted_files
    for path in uncommitted_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(path).write_text("not parquet")
    assert collect_sorted_rows(table.read()) == [(1, 1, "x"), (2, 1, "y")]
    merge_batch(1, (1, 10, "x"), (3, 5, "z"))
    merge_batch(2, (2, 2, "y"))
    assert collect_sorted_rows(table.read()) == [(1, 11, "x"), (2, 3, "y"), (3, 5, "z")]


def test_snapshot_is_readable_after_next_merge_and_old_versions_are_deleted(
    sums, tmp_path
):
    table, merge_batch = sums
    for batch_id in range(1, 4):
        snapshot_df = table.read(["x"])
        merge_batch(batch_id, (1, 1, "x"))
        assert collect_sorted_rows(snapshot_df) == [(1, batch_id, "x")]
    assert len(get_part_file_mtimes(tmp_path / "sums/part=x")) == 2


def test_merge_on_read_applies_changes_once_across_compactions_crashes_and_replays(
    spark, tmp_path
):
    schema = "k int, n bigint, part string"
    base_table = UpsertTable(spark, str(tmp_path / "sums"), schema, "part")
    table = MergeOnReadTable(
        base_table, make_additive_merge(["k", "part"]), fold_after=2
    )
    for batch_id in range(5):
        batch_df = create_dataframe(spark, [(1, 10**batch_id, "x")], schema)
        with inject_crash(merging, "write_table", after=True), pytest.raises(
            SimulatedCrash
        ):
            table.merge(batch_df, batch_id)
        for _ in range(2):
            table.merge(batch_df, batch_id)
        assert collect_sorted_rows(table.read()) == [
            (1, int("1" * (batch_id + 1)), "x")
        ]
    assert collect_sorted_rows(base_table.read()) == [(1, 1111, "x")]
    assert len(list((tmp_path / "sums-changes").glob("?-?"))) == 4


def test_revised_schedule_restates_only_changed_days(spark, inputs, tmp_path):
    def make_version(*rows: dict):
        return Inputs(spark, inputs(trips=rows)).trips_of_a

    def apply_version(trips_df) -> list[tuple]:
        changes = schedule.receive(trips_df)
        daily_rows = collect_sorted_rows(
            schedule.days_after(changes), "day", "added", "removed", "trips", "freight"
        )
        return [(day.month, *rest) for day, *rest in daily_rows]

    january = {"data_rota": "2026-01-05", "veiculo": None}
    february = {"data_rota": "2026-02-05"}
    schedule = ScheduleVersions(spark, str(tmp_path / "store"))
    schedule.receive(make_version(january, february, {}, {}, {}))
    mtimes_before = get_part_file_mtimes(tmp_path / "store/totals/month_key=2026-01")
    revised_df = make_version({"custo_frete": "600"}, {}, january)
    assert apply_version(revised_df) == [
        (1, 0, 0, 1, 550),
        (2, 0, 1, 0, 0),
        (3, 1, 2, 2, 1150),
    ]
    assert apply_version(revised_df) == [(1, 0, 0, 1, 550), (3, 0, 0, 2, 1150)]

    with inject_crash(schedule.trips, "merge"), pytest.raises(SimulatedCrash):
        schedule.receive(make_version(january, february))
    assert apply_version(revised_df) == [
        (1, 0, 0, 1, 550),
        (2, 0, 1, 0, 0),
        (3, 2, 0, 2, 1150),
    ]
    assert (
        mtimes_before
        and get_part_file_mtimes(tmp_path / "store/totals/month_key=2026-01")
        == mtimes_before
    )


@pytest.fixture
def loads(tmp_path):
    """Provide a helper that writes a numbered invoice load for March days and returns its path."""

    def write_load(load_no: int, *days: int, **overrides) -> str:
        path = tmp_path / f"load-{load_no}.parquet"
        write_source(
            path,
            "invoices",
            [{"data_saida": f"2026-03-{d:02}", **overrides} for d in days],
        )
        return str(path)

    return write_load


def read_daily_totals(store: refresh.DailyVolume) -> list[tuple]:
    totals = collect_sorted_rows(
        store.totals(), "day", "invoices", "deliveries", "last_load"
    )
    return [(day.day, *rest) for day, *rest in totals]


def test_load_rebuilds_only_affected_days_and_counts_split_delivery_once(
    spark, loads, tmp_path
):
    store = refresh.DailyVolume(spark, str(tmp_path / "store"), Rules())
    store.apply(1, loads(1, 1, 2))
    first_day_mtimes = get_part_file_mtimes(tmp_path / "store/totals/day=2026-03-01")
    second_load = loads(2, 2, 3)
    assert store.apply(2, second_load) == ["2026-03-02", "2026-03-03"]
    all_mtimes = get_part_file_mtimes(tmp_path / "store")
    assert store.apply(2, second_load) == []
    assert read_daily_totals(store) == [(1, 1, 1, 1), (2, 2, 1, 2), (3, 1, 1, 2)]
    assert get_part_file_mtimes(tmp_path / "store") == all_mtimes
    assert first_day_mtimes and first_day_mtimes.items() <= all_mtimes.items()


def test_corrected_load_replaces_previous_version(spark, loads, tmp_path):
    store = refresh.DailyVolume(spark, str(tmp_path / "store"), Rules())
    store.apply(1, loads(1, 2))
    store.apply(2, loads(2, 2, 3))
    store.apply(2, loads(2, 4))
    assert read_daily_totals(store) == [(2, 1, 1, 1), (4, 1, 1, 2)]


def test_changing_columns_or_exclusions_triggers_full_rebuild(spark, loads, tmp_path):
    store_dir = str(tmp_path / "store")
    first_load = loads(1, 1, nome_cliente="OWN")
    second_load = loads(2, 2)
    for load_no, path in enumerate((first_load, second_load), start=1):
        refresh.DailyVolume(spark, store_dir, Rules()).apply(load_no, path)
    extra_column_store = refresh.DailyVolume(
        spark, store_dir, Rules(), [*VOLUME_COLUMNS, "nff"]
    )
    assert extra_column_store.apply(2, second_load) == ["2026-03-01", "2026-03-02"]
    filtered_store = refresh.DailyVolume(
        spark, store_dir, Rules(internal_customers=["OWN"])
    )
    filtered_store.apply(2, second_load)
    assert read_daily_totals(filtered_store) == [(2, 1, 1, 2)]


@pytest.mark.parametrize("step", ["write_table", "replace_partitions"])
def test_interrupted_refresh_can_be_retried(spark, loads, tmp_path, step):
    store = refresh.DailyVolume(spark, str(tmp_path / "store"), Rules())
    store.apply(1, loads(1, 1, 2))
    second_load = loads(2, 2)
    with inject_crash(refresh, step, after=True), pytest.raises(SimulatedCrash):
        store.apply(2, second_load)
    store.apply(2, second_load)
    assert read_daily_totals(store) == [(1, 1, 1, 1), (2, 2, 1, 2)]


def test_channel_lookup_keeps_earliest_registry_row_across_loads(
    spark, inputs, tmp_path
):
    def make_registry(*rows: tuple):
        records = [
            dict(zip(("row_no", "cod_cliente", "nome_canal"), row)) for row in rows
        ]
        return Inputs(spark, inputs(customer_registry=records)).source(
            "customer_registry"
        )

    lookup = ChannelLookup(spark, str(tmp_path / "store"))
    lookup.merge(make_registry((2, "1", "A"), (8, "2", "A"), (4, "x", "A")), load_no=1)
    second_load_df = make_registry((3, "1.0", "B"), (5, "2", None), (7, "3", "B"))
    for _ in range(2):
        lookup.merge(second_load_df, load_no=2)
        assert collect_sorted_rows(lookup.outcomes(2)) == [
            (1, 2, "A", "kept"),
            (2, 5, None, "updated"),
            (3, 7, "B", "inserted"),
        ]


def test_restating_matches_is_idempotent_and_equals_full_recompute(
    spark, folders, tmp_path
):
    sources = Inputs(spark, folders["odd"])
    store = MatchStore(spark, str(tmp_path))
    store.enter(
        sources.source("occurrences"),
        sources.source("invoices").filter("row_no % 3 = 0"),
    )
    late_df = sources.source("invoices").filter("row_no % 3 != 0")
    assert not store.restate(late_df).isEmpty()
    assert store.restate(late_df).isEmpty()
    non_null_key_filter = (
        "company IS NOT NULL AND invoice_no + customer IS NOT NULL AND day IS NOT NULL"
    )
    expected_sql = f"SELECT DISTINCT * FROM ({render_statement('asof_departure')}) WHERE {non_null_key_filter}"
    assert_matches_sql(store.read(), expected_sql, folders["odd"])


def test_late_row_replaces_same_day_departure_only_if_row_number_is_lower(
    spark, inputs, tmp_path
):
    initial_inputs = Inputs(
        spark,
        inputs(
            invoices=[{"nff": nff, "row_no": 10 + nff} for nff in (1, 2, 3)],
            occurrences=[{"documento": nff} for nff in (1, 2, 3)],
        ),
    )
    late_dir = inputs(
        invoices=[
            {"nff": 1, "row_no": 1, "transportadora": "200"},
            {"nff": 2, "row_no": 99, "transportadora": "200"},
            {"nff": 3, "row_no": 3},
        ]
    )
    store = MatchStore(spark, str(tmp_path / "store"))
    store.enter(initial_inputs.source("occurrences"), initial_inputs.source("invoices"))
    assert collect_sorted_rows(
        store.restate(Inputs(spark, late_dir).source("invoices"))
    ) == [("09", 1, 7, date(2026, 3, 10), 0, 100, "AAA0001", 0, 200, "AAA0001")]
