"""Tests for batch job outputs, run logs and input validation."""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulbook.functions.exact import published
from haulbook.jobs import exports
from haulbook.jobs.audit import dq_source_rows
from haulbook.jobs.distribution import distribution_report_job
from haulbook.jobs.document import BUNDLE_MAPPINGS, write_document
from haulbook.jobs.page_data import (
    read_published_dimensions,
    read_published,
    saving_data_export,
    volume_data_export,
)
from haulbook.jobs.period_report import build_period_report
from haulbook.jobs.reconciliation import report_reconciliation
from haulbook.jobs.runlog import open_run_journal
from haulbook.jobs.saving import freight_saving_job
from haulbook.jobs.volume import query_cube, national_volume_job, read_cube
from haulbook.reports import saving, trips, volume
from haulbook.reports.cube import decode
from haulbook.sources.headers import SourceError
from haulbook.staging.volume import VOLUME_COLUMNS
from haulbook.statements import render_statement
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_sorted_rows,
    inject_crash,
)

pytestmark = pytest.mark.usefixtures("only_scalable_plans")

MAIN = "distribution_report"
VOLUME = "national_volume"
SAVING = "freight_saving"


def copy_inputs(source: str, target: Path, exclude=(), **columns) -> str:
    """Copy an input directory, skipping excluded tables and selecting any given columns per table."""
    target.mkdir()
    for path in Path(source).glob("*.parquet"):
        if path.stem not in exclude:
            pq.write_table(
                pq.read_table(path, columns=columns.get(path.stem)), target / path.name
            )
    return str(target)


@pytest.fixture(scope="module")
def report(spark, folders, tmp_path_factory) -> str:
    """Return a report directory built from sample inputs, then overwritten from edge-case inputs."""
    output_dir = str(tmp_path_factory.mktemp("report"))
    distribution_report_job(spark, folders["sample"], output_dir)
    distribution_report_job(spark, folders["odd"], output_dir)
    return output_dir


def test_other_job_success_does_not_mask_failed_distribution_run(
    spark, inputs, tmp_path
):
    input_dir = inputs(invoices=[{}], trips=[{}])
    output_dir = str(tmp_path / "out")
    with inject_crash(trips, "segment_grains"), pytest.raises(SimulatedCrash):
        distribution_report_job(spark, input_dir, output_dir)
    national_volume_job(spark, input_dir, output_dir)
    with pytest.raises(SourceError, match="no finished run of distribution_report"):
        report_reconciliation(spark, input_dir, output_dir)
    with pytest.raises(SourceError, match="no finished run of distribution_report"):
        build_period_report(spark, output_dir, "all")
    assert collect_sorted_rows(query_cube(spark, output_dir), "invoices") == [(1,)]


def test_run_log_records_start_time_row_counts_and_warnings(spark, report):
    record = open_run_journal(spark, report, MAIN).last()
    assert (record["status"], record["error"]) == ("succeeded", None)
    assert record["started_at"] and record["row_counts"]["trip_kpis"] == 6
    assert any("match no departure" in warning for warning in record["warnings"])


def test_document_part_files_concatenate_into_json_with_all_records(
    spark, report, without_broadcast
):
    lines_df = write_document(spark, report)
    parts = sorted(Path(report, "document").glob("part-*"))
    text = "".join(part.read_text(encoding="utf-8") for part in parts)
    assert len(parts) > 1
    assert text == "".join(f"{row.text}\n" for row in sorted(lines_df.collect()))

    document = json.loads(text)
    assert (
        datetime.strptime(document["generated_at"], "%d/%m/%Y %H:%M") <= datetime.now()
    )
    ranked = document["operators"]["both"]["redelivery_by_carrier_reason"]
    assert ranked == sorted(
        ranked, key=lambda row: (row["period"], -row["redeliveries"])
    )
    for table, (column, bundles) in BUNDLE_MAPPINGS.items():
        expected = pq.read_table(f"{report}/{table}", partitioning=None).to_pylist()
        actual = []
        for bundle in bundles:
            node = document
            for key in bundle.split("/"):
                node = node[key]
            actual += [
                {**record, column: key} if column else record for record in node[table]
            ]
        to_canonical_json = json.JSONEncoder(sort_keys=True, default=str).encode
        assert sorted(map(to_canonical_json, actual)) == sorted(
            map(to_canonical_json, expected)
        )


def test_reconciliation_detects_stale_tables(spark, inputs, tmp_path):
    tables = {"invoices": [{}], "occurrences": [{}], "trips": [{}]}
    input_dir = inputs(**tables)
    output_dir = str(tmp_path / "out")
    distribution_report_job(spark, input_dir, output_dir)
    with pytest.raises(SourceError, match="lacks the tables volume_encoded"):
        report_reconciliation(spark, input_dir, output_dir)
    national_volume_job(spark, input_dir, output_dir)
    assert (
        collect_sorted_rows(
            report_reconciliation(spark, input_dir, output_dir), "difference"
        )
        == [(0,)] * 4
    )

    updated_dir = inputs(**{**tables, "invoices": [{}, {}, {"cod_cliente": "8"}]})
    assert collect_sorted_rows(
        report_reconciliation(spark, updated_dir, output_dir),
        "check_name",
        "difference",
    ) == [
        ("delivery_days", 1),
        ("vehicle_rows", 0),
        ("volume_rows", 2),
        ("weight_bands", 0),
    ]


def test_write_document_requires_finished_run(spark, tmp_path):
    with pytest.raises(SourceError, match="no finished run"):
        write_document(spark, str(tmp_path))


def test_distribution_job_reports_all_missing_inputs_and_writes_nothing(
    spark, folders, tmp_path
):
    input_dir = copy_inputs(
        folders["odd"],
        tmp_path / "in",
        ["fleet_used", "rule_lists"],
        trips_b=["id_viagem"],
    )
    with pytest.raises(SourceError) as exc_info:
        distribution_report_job(spark, input_dir, str(tmp_path / "out"))
    assert all(
        name in str(exc_info.value)
        for name in ("fleet_used", "rule_lists", "capacidade")
    )
    assert not (tmp_path / "out").exists()


def test_distribution_job_treats_order_sheets_as_optional(spark, inputs, tmp_path):
    order_tables = ["orders_dedicated", "orders_planned", "orders_pending"]
    input_dir = copy_inputs(inputs(trips=[{}]), tmp_path / "in", order_tables)
    kpis_df = distribution_report_job(spark, input_dir, str(tmp_path / "out")).filter(
        "operator = 'a'"
    )
    assert collect_sorted_rows(
        kpis_df, "trips", "dedicated_weight", "planned", "pending"
    ) == [(1, 0, 0, 0)]
    warnings = " ".join(
        open_run_journal(spark, str(tmp_path / "out"), MAIN).last()["warnings"]
    )
    assert all(name in warnings for name in order_tables)


def test_volume_job_requires_only_volume_columns_and_logs_control_totals(
    spark, inputs, tmp_path
):
    rows = [
        {},
        {},
        {"nome_cliente": "OWN PLANT"},
        {"nome_cliente": "OWN LAB", "uf": "XX"},
    ]
    input_dir = copy_inputs(
        inputs(invoices=rows), tmp_path / "in", invoices=list(VOLUME_COLUMNS)
    )
    for _ in range(2):
        cube_df = national_volume_job(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(cube_df, "customer_name", "invoices") == [
        ("OWN LAB", 1),
        ("SHOP", 2),
    ]
    facts_df = spark.read.parquet(f"{tmp_path}/out/volume_encoded/month=2026-03")
    assert "string" not in dict(facts_df.dtypes).values()

    record = open_run_journal(spark, str(tmp_path / "out"), VOLUME).last()
    assert {name: float(value) for name, value in record["figures"].items()} == {
        "invoices": 3,
        "deliveries": 1,
        "weight": 30,
        "goods_value": 150,
    }
    assert sorted(warning.split(":")[0] for warning in record["warnings"]) == [
        "excluded_internal_customer",
        "no_region",
        "unlisted_internal_customer",
    ]

    missing_column_dir = copy_inputs(
        input_dir, tmp_path / "lacking", invoices=list(VOLUME_COLUMNS[:-1])
    )
    with pytest.raises(SourceError, match="valor_total"):
        national_volume_job(spark, missing_column_dir, str(tmp_path / "unused"))


def test_distinct_deliveries_are_recomputed_for_cube_slice(spark, inputs, tmp_path):
    rows = [{}, {"cidade": "ITU"}, {"empresa": 30}, {"uf": "BA", "cod_cliente": "8"}]
    national_volume_job(spark, inputs(invoices=rows), str(tmp_path / "out"))
    southeast_df = read_cube(spark, str(tmp_path / "out")).filter("region = 'Sudeste'")
    totals_df = volume.by_company(southeast_df).filter("period = 'all'")
    assert collect_sorted_rows(totals_df, "company", "invoices", "deliveries") == [
        ("09", 2, 1),
        ("30", 1, 1),
        ("TOTAL", 3, 1),
    ]


def test_cube_query_prunes_month_partitions_and_groups_carriers_by_code(
    spark, inputs, tmp_path, capsys
):
    rows = [{}, {"empresa": 30, "uf": "MG"}, {"transportadora": "200"}, {"uf": "BA"}]
    rows += [{"data_saida": day} for day in ("2026-03-09", "2026-03-31", "2026-04-01")]
    output_dir = str(tmp_path / "out")
    with pytest.raises(SourceError, match="no finished run of national_volume"):
        query_cube(spark, output_dir)
    national_volume_job(spark, inputs(invoices=rows), output_dir)
    for path in (tmp_path / "out/volume_encoded/month=2026-04").glob("part-*"):
        # Corrupt this month's partition so that any attempt to read it fails.
        path.write_text("not parquet")
    date_range = date(2026, 3, 10), date(2026, 3, 31)
    slice_df = query_cube(
        spark, output_dir, ["carrier_key", "uf"], *date_range, {"region": ["Sudeste"]}
    )
    assert collect_sorted_rows(slice_df) == [
        (0, "TOTAL", "TOTAL", 4, 3, 1, 40, 200),
        (1, "100", "TOTAL", 3, 2, 1, 30, 150),
        (1, "200", "TOTAL", 1, 1, 1, 10, 50),
        (2, "100", "MG", 1, 1, 1, 10, 50),
        (2, "100", "SP", 2, 2, 1, 20, 100),
        (2, "200", "SP", 1, 1, 1, 10, 50),
    ]
    slice_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*>= 2026-03", capsys.readouterr().out)


def test_decoded_published_cube_matches_stored_cube(spark, folders, tmp_path):
    output_dir = str(tmp_path)
    stale_partition = tmp_path / "published/volume_facts/month_key=1999-01"
    stale_partition.mkdir(parents=True)
    volume_data_export(spark, folders["odd"], output_dir)
    decoded_df = decode(
        read_published(spark, output_dir, "volume_facts"),
        read_published_dimensions(spark, output_dir),
    )
    assert_matches_sql(
        published(decoded_df), render_statement("national_volume_job"), folders["odd"]
    )
    assert datetime.strptime(
        *read_published(spark, output_dir, "volume_header").first(), "%d/%m/%Y %H:%M"
    )
    assert not stale_partition.exists()


def test_reading_one_month_of_published_savings_skips_other_partitions(
    spark, inputs, tmp_path
):
    april = dict(
        data_saida="2026-04-02", num_romaneio="007", cidade="ÁGUA", peso_bruto="-1"
    )
    output_dir = str(tmp_path / "out")
    input_dir = inputs(manifests=[{"modelo_veiculo": None}, april])
    assert collect_sorted_rows(
        saving_data_export(spark, input_dir, output_dir),
        "label",
        "span",
        "vehicle_types",
    ) == [
        (label, "10/03/2026 a 02/04/2026", ["", "VAN"])
        for label in ("abr/26", "mar/26")
    ]
    # Add a corrupt file so that any attempt to read this partition fails.
    Path(output_dir, "published/saving_lines/month_key=2026-03/broken.json").write_text(
        "{not json"
    )
    lines_df = read_published(spark, output_dir, "saving_lines", "2026-04")
    assert collect_sorted_rows(lines_df, "manifest", "city", "weight") == [
        ("007", "ÁGUA", -1)
    ]


def test_saving_job_warns_about_defaulted_column_and_dropped_rows(
    spark, inputs, tmp_path
):
    source_dir = inputs(
        manifests=[{"modelo_veiculo": "vuc"}, {"qtd_veiculos": "5"}, {"data_saida": ""}]
    )
    columns = [
        n
        for n in pq.read_schema(f"{source_dir}/manifests.parquet").names
        if n != "qtd_veiculos"
    ]
    input_dir = copy_inputs(source_dir, tmp_path / "in", manifests=columns)
    monthly_df = freight_saving_job(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(monthly_df, "label", "vehicles") == [
        ("Período completo", 2),
        ("mar/26", 2),
    ]
    assert pq.read_table(tmp_path / "out/vehicle_types")["vehicle"].to_pylist() == [
        "VAN",
        "VUC",
    ]
    default_warning, dropped_warning = open_run_journal(
        spark, str(tmp_path / "out"), SAVING
    ).last()["warnings"]
    assert "qtd_veiculos" in default_warning and "dropped 1 rows" in dropped_warning


def test_saving_job_rejects_sheet_without_valid_dates(spark, inputs, tmp_path):
    with pytest.raises(SourceError, match="valid date"):
        freight_saving_job(
            spark, inputs(manifests=[{"data_saida": "?"}]), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_failed_run_is_logged_and_retry_succeeds(spark, inputs, tmp_path, monkeypatch):
    input_dir = inputs(manifests=[{}])
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(saving, "monthly", lambda manifests: 1 / 0)
        freight_saving_job(spark, input_dir, output_dir)
    record = open_run_journal(spark, output_dir, SAVING).last()
    assert record["status"] == "failed" and "ZeroDivisionError" in record["error"]
    freight_saving_job(spark, input_dir, output_dir)
    assert (
        open_run_journal(spark, output_dir, SAVING).last()["row_counts"][
            "saving_detail"
        ]
        == 1
    )


def test_each_series_reads_only_its_latest_month(spark, inputs, tmp_path):
    input_dir = inputs(trips=[{}, {"data_rota": "2026-04-02"}], fleet_offered=[{}])
    latest_df = exports.latest_month_series(spark, input_dir, str(tmp_path / "out"))
    for path in (tmp_path / "out/day_series/series=cost_per_kg/month_key=2026-03").glob(
        "part-*"
    ):
        # Corrupt this month's partition so that any attempt to read it fails.
        path.write_text("not parquet")
    assert collect_sorted_rows(latest_df, "series", "month_key", "figure") == [
        ("cost_per_kg", "2026-04", 0.5),
        ("fleet_offered", "2026-03", 1),
        ("fleet_used", "2026-03", 0),
    ]


def test_rejected_rows_are_quarantined_unchanged(spark, inputs, tmp_path):
    input_dir = inputs(
        customer_registry=[{}, {"cod_cliente": " 7 "}, {"cod_cliente": "3.188"}]
    )
    dq_source_rows(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine/customer_registry")
    ) == [
        (2, " 7 ", "RETAIL", "repeated_code"),
        (3, "3.188", "RETAIL", "bad_code"),
    ]


def test_quarantined_rows_preserve_extra_columns_and_string_ids(
    spark, inputs, tmp_path
):
    path = Path(inputs(trips=[{}]), "trips.parquet")
    table = pq.read_table(path).drop_columns("id_viagem")
    pq.write_table(
        table.append_column("id_viagem", [["x7"]]).append_column("note", [["n"]]), path
    )
    dq_source_rows(spark, str(path.parent), str(tmp_path / "out"))
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine/trips")
    assert collect_sorted_rows(rejected_df, "id_viagem", "note", "outcome") == [
        ("x7", "n", "no_id")
    ]
