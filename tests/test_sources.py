"""Tests for column resolution, sheet ingestion and input validation, using synthetic sheets."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulbook import Settings
from haulbook.jobs import ingest
from haulbook.plans.trips import pending_deliveries
from haulbook.sources import rules
from haulbook.sources.headers import MissingColumnsError
from haulbook.sources.layouts import (
    INVOICES,
    LAYOUTS,
    MANIFESTS,
    OCCURRENCES,
    ORDERS_PLANNED,
)
from haulbook.sources.sheets import read_sheets
from haulbook.sources.tables import conform_to_layout, read_table
from tests.support import RULES, create_dataframe, collect_sorted_rows

TRIP_HEADER = ["", "", *(field.headers[0] for field in LAYOUTS["trips"].fields)]


def write_csv(path: Path, rows, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as csv_file:
        csv.writer(csv_file).writerows(rows)


def make_trip_row(trip_id: str, vehicle: str = "VAN") -> list[str]:
    return [
        "",
        "",
        trip_id,
        "2026-03-10",
        "100",
        "200",
        "50",
        "3",
        vehicle,
        "1",
        "frescal",
        "tl",
    ]


def test_exact_header_match_takes_precedence_over_leftmost_prefix_match():
    column_indexes = ORDERS_PLANNED.locate(
        ["Peso Cubado", "PESO", "razao_social", "Carro Nº", "DATA SAIDA"]
    )
    assert (
        column_indexes["peso_kg"],
        column_indexes["carro_n"],
        column_indexes["uf"],
    ) == (1, 3, None)
    column_indexes = ORDERS_PLANNED.locate(
        ["Data Saída", "Carro N", "Razão Social", "Peso Líq.", "peso_kg"]
    )
    assert column_indexes["peso_kg"] == 3


def test_error_lists_missing_and_available_columns():
    with pytest.raises(
        MissingColumnsError, match=r"\['carro_n', 'peso_kg'\].*'Razão Social'"
    ):
        ORDERS_PLANNED.locate(["Data Saída", "Razão Social"])


def test_source_validation_checks_only_required_columns(spark, inputs):
    invoices_df = spark.read.parquet(f"{inputs(invoices=[{}, {}])}/invoices.parquet")
    candidates = [
        ingest.SourceCandidate(
            "invoices",
            "lean",
            invoices_df.drop("peso_bruto").selectExpr("1 AS extra", "*"),
        ),
        ingest.SourceCandidate("invoices", "broken", invoices_df.drop("uf", "nff")),
    ]
    assert collect_sorted_rows(ingest.validate_sources(spark, candidates)) == [
        ("invoices", "broken", False, "nff,uf", None),
        ("invoices", "lean", True, "", 2),
    ]


def test_conform_to_layout_resolves_headers_and_casts_types(spark):
    source_df = create_dataframe(
        spark,
        [("12.0", 9, 7.0, "SP", "2014", datetime(2026, 3, 10, 8), "x", 100)],
        "DOCUMENTO string, Empresa int, `COD. CLIENTE` double, uf string, "
        "`MOTIVO OCORRÊNCIA` string, `DATA  INCLUSÃO` timestamp_ntz, desc_just string, transp int",
    )
    assert collect_sorted_rows(conform_to_layout(source_df, OCCURRENCES)) == [
        (12, "9", "7.0", "SP", 2014, "2026-03-10 08:00:00", "x", "100", None)
    ]


def test_trip_ingestion_skips_all_rows_before_header(spark, tmp_path):
    title_rows = [["", "", "Schedule"], make_trip_row("99"), *[[""] * 12] * 8]
    data_rows = [make_trip_row("1", " VAN\t"), make_trip_row("")]
    write_csv(tmp_path / "in/a.csv", [*title_rows, TRIP_HEADER, *data_rows])
    reordered = [
        row[::-1]
        for row in (TRIP_HEADER, make_trip_row("2", ""), make_trip_row("2", ""))
    ]
    write_csv(tmp_path / "in/b.csv", [["Schedule"], *[[]] * 9, *reordered], "utf-8-sig")
    loaded_df = ingest.ingest_trip_sheets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(loaded_df, "trip_id", "vehicle", "weight", "route") == [
        (1, " VAN\t", 110, "FRESCAL"),
        (2, None, 110, "FRESCAL"),
        (2, None, 110, "FRESCAL"),
    ]
    assert (tmp_path / "out/trips/month_key=2026-03").is_dir()


def test_ingestion_fails_if_any_sheet_lacks_required_header(spark, tmp_path):
    write_csv(tmp_path / "in/a.csv", [TRIP_HEADER, make_trip_row("1")])
    write_csv(tmp_path / "in/b.csv", [TRIP_HEADER[:-1], make_trip_row("2")[:-1]])
    with pytest.raises(MissingColumnsError, match="motorista"):
        ingest.ingest_trip_sheets(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_order_ingestion_preserves_special_characters_and_file_order(spark, tmp_path):
    customer_name = 'BAR "DO ZÉ", \\ 1\nLTDA'
    write_csv(
        tmp_path / "in/b.csv",
        [
            ["Peso Cubado", "PESO", "razao_social", "CARRO N.", "DATA SAIDA"],
            ["0", "5", "z", "2", "45292"],
        ],
    )
    write_csv(
        tmp_path / "in/a.csv",
        [
            ["Data Saída", "Carro Nº", "Razão Social", "Cidade", "UF", "Peso (kg)"],
            ["2024-01-01", "3.0", customer_name, "itu", "sp", "1.5"],
            ["2024-01-01", "", "no car", "itu", "sp", "1"],
        ],
    )
    loaded_df = ingest.ingest_order_sheets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [tuple(row)[1:] for row in loaded_df.orderBy("row_no").collect()] == [
        (date(2024, 1, 1), "3", customer_name, "ITU", "SP", 1.5),
        (date(2024, 1, 1), "2", "Z", "", "", 5.0),
    ]


@pytest.mark.parametrize(
    "content",
    [
        None,
        "",
        "\n",
        ",,,\n,,,\n",
        '"";" "\n',
        "Data Saida,Carro N,Razao Social,Peso\n",
    ],
)
def test_missing_or_empty_order_sheet_returns_empty_dataframe_with_schema(
    spark, tmp_path, content
):
    if content is not None:
        (tmp_path / "in").mkdir()
        (tmp_path / "in/a.csv").write_text(content)
    loaded_df = ingest.ingest_order_sheets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert loaded_df.isEmpty()
    assert dict(loaded_df.dtypes)["day"] == "date"


def test_manifest_vehicle_count_defaults_to_one_when_column_is_missing(
    spark, tmp_path, caplog
):
    header = [field.headers[0] for field in MANIFESTS.fields]
    record = ["1", "2026-03-10", "VAN", "ITU", "2", "10", "20", "3", "300", "400"]
    write_csv(
        tmp_path / "in/named/a.csv", [header, record, [*record[:7], "", *record[8:]]]
    )
    write_csv(
        tmp_path / "in/no name/a.csv",
        [["X", *header[:7], "", *header[8:]], ["", *record]],
    )
    write_csv(
        tmp_path / "in/without/a.csv",
        [row[:7] + row[8:] for row in (header, record, record)],
    )
    totals_df = ingest.ingest_manifest_sheets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        totals_df, "layout", "manifests", "vehicles", "ltl_cost"
    ) == [
        ("named", 2, 3, 800),
        ("no name", 1, 3, 400),
        ("without", 2, 2, 800),
    ]
    assert caplog.text.count("no column qtd_veiculos; assuming 1") == 1


@pytest.mark.parametrize(
    "name", ["invoices", "occurrences", "trips_b", "orders_pending"]
)
def test_read_table_returns_same_rows_from_csv_and_parquet(
    spark, folders, tmp_path, name
):
    layout = LAYOUTS[name]
    rows = pq.read_table(f"{folders['sample']}/{name}.parquet").to_pylist()
    header = [(*field.headers, field.name)[0] for field in layout.fields]
    write_csv(tmp_path / f"{name}.csv", [header, *(row.values() for row in rows)])
    parquet_df = read_table(spark, folders["sample"], layout).replace("", None)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), layout)
    ) == collect_sorted_rows(parquet_df)


def test_reads_semicolon_separated_sheets(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Cliente;Município;Estado;Entrega Peso\nbar;itu;sp;1,5\n"
    )
    result_df = read_sheets(
        spark, str(tmp_path), LAYOUTS["orders_pending"], separator=";"
    )
    assert collect_sorted_rows(result_df, "entrega_peso") == [("1,5",)]


@pytest.mark.parametrize("separator", [";", "\t"])
def test_detects_separator_from_header(spark, tmp_path, separator):
    rows = [
        ["Cliente", "Município", "Estado", "Entrega Peso"],
        ["a,b,c,d", "itu", "sp", "1,5"],
    ]
    (tmp_path / "orders_pending.csv").write_text("\n".join(map(separator.join, rows)))
    assert collect_sorted_rows(pending_deliveries(spark, str(tmp_path))) == [
        ("A,B,C,D", "ITU", "SP", 1.5)
    ]


def test_resolves_columns_in_wide_sheets(spark, tmp_path):
    unused_columns = [f"other {n}" for n in range(150)]
    header = [
        "Data Saída",
        "Carro N",
        "Razão Social",
        "Peso",
        *unused_columns,
        "Cidade",
    ]
    write_csv(
        tmp_path / "a.csv",
        [header, ["2026-03-10", "1", "bar", "5", *unused_columns, "itu"]],
    )
    assert collect_sorted_rows(
        read_sheets(spark, str(tmp_path), ORDERS_PLANNED), "cidade"
    ) == [("itu",)]


@pytest.mark.parametrize("weight", ["Peso", "Peso\n(kg)"])
def test_resolves_columns_after_consecutive_blank_headers(spark, tmp_path, weight):
    header = [
        "Data Saída",
        "Carro N",
        "Razão Social",
        weight,
        *[""] * 30,
        "Cidade",
        "UF",
    ]
    write_csv(
        tmp_path / "a.csv",
        [header, ["2026-03-10", "1", "bar", *[""] * 31, "itu", "sp"]],
    )
    result_df = read_sheets(spark, str(tmp_path), ORDERS_PLANNED)
    assert collect_sorted_rows(result_df, "cidade", "uf") == [("itu", "sp")]


def test_detects_header_and_separator_per_file(spark, tmp_path):
    for n in range(201):
        header = ["Cliente", f"note {n}", "Município", "Estado", "Entrega Peso"]
        rows = [
            row[:: 1 if n % 2 else -1]
            for row in (header, [f"c{n}", "", "itu", "sp", "5"])
        ]
        (tmp_path / f"{n}.csv").write_text("\n".join(map(",;\t"[n % 3].join, rows)))
    (tmp_path / "cleared.csv").write_text(";;;\n")
    result_df = read_sheets(spark, str(tmp_path), LAYOUTS["orders_pending"])
    assert collect_sorted_rows(result_df, "cliente", "entrega_peso") == sorted(
        (f"c{n}", "5") for n in range(201)
    )


def test_blank_pending_sheet_returns_no_rows(spark, tmp_path):
    (tmp_path / "orders_pending.csv").write_text(",,,\n")
    assert pending_deliveries(spark, str(tmp_path)).isEmpty()


def test_pending_deliveries_accepts_header_variants_and_rejects_missing_columns(
    spark, tmp_path
):
    assert pending_deliveries(spark, str(tmp_path)).isEmpty()
    schema = (
        "CLIENTE string, `Município` string, estado string, `Entrega - Peso` string"
    )
    source_df = create_dataframe(
        spark, [("bar", "itu", None, "2.468,155"), ("17", None, " ", "9")], schema
    )
    source_df.write.parquet(f"{tmp_path}/good/orders_pending.parquet")
    assert collect_sorted_rows(pending_deliveries(spark, f"{tmp_path}/good")) == [
        ("BAR", "ITU", "", 2468.16)
    ]
    source_df.drop("estado").write.parquet(f"{tmp_path}/bad/orders_pending.parquet")
    with pytest.raises(MissingColumnsError, match="estado"):
        pending_deliveries(spark, f"{tmp_path}/bad")


def test_parquet_source_requires_row_number_column(spark, inputs):
    invoices_df = spark.read.parquet(f"{inputs()}/invoices.parquet")
    with pytest.raises(MissingColumnsError, match="row_no"):
        conform_to_layout(invoices_df.drop("row_no"), INVOICES)


def test_read_rules_supports_csv_and_large_rule_lists(spark, inputs, tmp_path):
    write_csv(
        tmp_path / "rule_lists.csv", [("list_name", "entry", "mapped_to"), *RULES]
    )
    loaded_rules = rules.read_rules(spark, str(tmp_path))
    assert loaded_rules == rules.read_rules(spark, inputs())
    assert loaded_rules.monitored_carriers == [100, 200, 300, 400]
    assert "XX" not in loaded_rules.state_regions
    towns = [("coast_town", f"TOWN {n}", None) for n in range(25_000)]
    assert len(rules.read_rules(spark, inputs(rules=towns)).coast_towns) == 25_000


@pytest.mark.parametrize(
    "text",
    [
        '{"home": "SP"}',
        '{"weight_factor": 1.00001}',
        '{"weight_band_limits": [50, 20]}',
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.json").write_text(text)
    with pytest.raises(ValueError):
        Settings.from_file(str(tmp_path / "settings.json"))
