"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from haulbook.cli import main
from tests.support import collect_sorted_rows, write_source

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The eight leading redelivery reasons" in capsys.readouterr().out


def test_run_applies_settings_and_filters(spark, inputs, tmp_path):
    (tmp_path / "settings.json").write_text('{"weight_factor": 1.5}')
    options = [
        "--settings",
        f"{tmp_path}/settings.json",
        "--period",
        "2026-03",
        "--operator",
        "a",
    ]
    folder = inputs(trips=[{}])
    assert (
        main(["run", "trip_grains", folder, *options, "--save", f"{tmp_path}/r"]) == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/r")
    assert collect_sorted_rows(saved_df, "vehicle", "weight") == [
        ("TOTAL", 1500),
        ("VAN", 1500),
    ]


@pytest.mark.parametrize("option", [["--period", "all"], ["--operator", "a"]])
def test_inapplicable_filter_is_reported_in_error(inputs, option):
    with pytest.raises(SystemExit, match=f"{option[0]} does not apply"):
        main(["run", "customer_channel", inputs(), *option])


def test_missing_input_exits_with_status_one(tmp_path, caplog):
    assert (
        main(
            ["run", "freight_saving_job", str(tmp_path), "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "manifests: missing input" in caplog.text


def test_apply_ingests_incremental_load(inputs, tmp_path, capsys):
    assert (
        main(
            [
                "apply",
                "volume",
                inputs(invoices=[{}]),
                f"{tmp_path}/s",
                "--load-no",
                "1",
            ]
        )
        == 0
    )
    assert "2026-03-10" in capsys.readouterr().out


def test_stream_processes_landing_folder(inputs, tmp_path, capsys):
    write_source(
        tmp_path / "landing/invoices/0.parquet", "invoices", [{"cidade": "ITU"}]
    )
    paths = [f"{tmp_path}/landing", f"{tmp_path}/store"]
    assert main(["stream", "cube", *paths, "--input", inputs()]) == 0
    assert "ITU" in capsys.readouterr().out
