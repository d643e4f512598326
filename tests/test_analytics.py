"""Test approximations against exact counts, and models against brute force and held-out days."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from haulbook.plans import studies
from tests.support import run_duckdb_query, collect_sorted_rows, write_source

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


@pytest.fixture(scope="module")
def folders(folders, data_root):
    return {**folders, "large": str(data_root / "sf0.1")}


@pytest.mark.parametrize("folder", ["odd", "large", "empty"])
def test_approx_quantiles_are_observed_weights_within_rank_error(
    spark, folders, folder
):
    exact = run_duckdb_query(
        """SELECT channel, period, list(kg ORDER BY kg)
           FROM (SELECT channel, period, sum(weight)::DOUBLE AS kg
                 FROM {{by_month_and_all delivery_rows}}
                 GROUP BY channel, period, operator, day, customer)
           GROUP BY ALL""",
        folders[folder],
    )
    actual = studies.approx_delivery_weight_quantiles(spark, folders[folder]).collect()
    for row, (*key, weights) in zip(sorted(actual), sorted(exact), strict=True):
        assert row[:3] == (*key, len(weights))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = np.flatnonzero(np.isclose(weights, value, rtol=1e-13, atol=0)) + 1
            assert (
                np.abs(ranks - quantile * len(weights)).min()
                <= 0.005 * len(weights) + 1
            )


def test_detects_heavy_hitters_among_many_rare_keys(spark, inputs):
    rows = [{"nff": n, "cod_cliente": str(n), "placa": None} for n in range(3000)]
    for n in range(0, 3000, 200):
        rows[n]["cod_cliente"] = "77777.0"
    result_df = studies.approx_heavy_keys(spark, inputs(invoices=rows))
    assert collect_sorted_rows(result_df) == [("customer", "77777", 15, 3000)]


def test_heavy_hitter_error_is_bounded_when_keys_outnumber_counters(spark, folders):
    exact = {
        row[:2]: row[2:]
        for row in run_duckdb_query("FROM {{approx_heavy_keys}}", folders["large"])
    }
    actual = studies.approx_heavy_keys(spark, folders["large"]).collect()
    assert exact.keys() <= {row[:2] for row in actual}
    for row in actual:
        true_count, total = exact.get(row[:2], (0.005 * row.total_rows, row.total_rows))
        assert (
            row.total_rows == total and 0 <= row.row_count - true_count < 0.0005 * total
        )


def test_identity_resolution_requires_name_and_postal_code(spark, inputs):
    linked = [
        (5, "BAR", "100"),
        (3, "bar ", "00000-100"),
        (3, "PUB", "200"),
        (4, "PUB", "200.0"),
    ]
    records = [
        *linked,
        (6, "PUB", "0"),
        (7, "PUB", None),
        (8, "", "200"),
        (9, None, "200"),
    ]
    rows = [
        {"cod_cliente": str(c), "nome_cliente": n, "cod_cep": p} for c, n, p in records
    ]
    actual = collect_sorted_rows(
        studies.customer_identity_groups(spark, inputs(invoices=rows))
    )
    assert actual == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 9, 1),
    ]


@pytest.mark.parametrize("folder", ["odd", "sample", "empty"])
def test_carrier_factors_match_reference_implementation(spark, folders, folder):
    cells = run_duckdb_query(
        """SELECT carrier_code, customer, served, coalesce(failed, 0)
           FROM (SELECT carrier_code, customer, count(DISTINCT (operator, day)) AS served
                 FROM {{delivery_rows}} GROUP BY ALL)
           LEFT JOIN (SELECT carrier_code, customer, count(DISTINCT day) AS failed
                      FROM {{redelivery_rows}} GROUP BY ALL) USING (carrier_code, customer)""",
        folders[folder],
    )

    def refit(key_index: int, weights: dict) -> dict:
        failed = defaultdict(int)
        expected = defaultdict(float)
        for cell in cells:
            failed[cell[key_index]] += cell[3]
            expected[cell[key_index]] += cell[2] * weights[cell[1 - key_index]]
        return {
            key: failed[key] / expected[key] if expected[key] else 0 for key in failed
        }

    factors = {cell[0]: 1.0 for cell in cells}
    for _ in range(10):
        rates = refit(1, factors)
        factors = refit(0, rates)

    actual = studies.carrier_mix_adjusted_rate(spark, folders[folder]).collect()
    assert {row.carrier_code: row.factor for row in actual} == pytest.approx(
        factors, rel=1e-10
    )
    for row in actual:
        base_rate = sum(n * rates[customer] for _, customer, n, _ in cells) / sum(
            c[2] for c in cells
        )
        carrier_cells = [cell for cell in cells if cell[0] == row.carrier_code]
        assert row.adjusted_pct == pytest.approx(
            100 * row.factor * base_rate, rel=1e-10
        )
        assert row[1:3] == (
            sum(cell[2] for cell in carrier_cells),
            sum(cell[3] for cell in carrier_cells),
        )


@pytest.mark.parametrize("folder", ["odd", "sample", "empty"])
def test_expected_freight_matches_numpy(spark, folders, folder, tmp_path):
    by_vehicle = run_duckdb_query(
        """SELECT {{clean vehicle}}, list(strftime(day, '%Y-%m')),
                  list([freight, 1, weight, stops, (km_band = 'long')::DOUBLE])
           FROM {{stage_trips}} WHERE weight > 0 AND freight > 0 AND km_band IS NOT NULL
           GROUP BY ALL""",
        folders[folder],
    )
    expected = {}
    for vehicle, months, values in by_vehicle:
        paid = np.array(values)[:, 0]
        design = np.array(values)[:, 1:]
        design = design if len(paid) >= 10 else design[:, :1]
        fitted = design @ np.linalg.lstsq(design, paid)[0]
        for month in set(months):
            mask = np.array(months) == month
            rmse = np.sqrt(np.mean((paid - fitted)[mask] ** 2))
            expected[vehicle, month] = (
                mask.sum(),
                paid[mask].sum(),
                fitted[mask].sum(),
                rmse,
            )

    actual = studies.trip_freight_model(spark, folders[folder], str(tmp_path)).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-8, abs=1e-7)
    assert spark.read.parquet(f"{tmp_path}/freight_models").count() == len(by_vehicle)


@pytest.mark.parametrize("files", [1, 2, 7])
def test_freight_model_handles_constant_feature_for_any_file_count(
    spark, inputs, files
):
    rng = np.random.default_rng(5)
    rows = []
    expected = {}
    for constant_index, vehicle in enumerate(["WEIGHT", "STOPS", "BAND"]):
        features = rng.integers([500, 1, 0], [9000, 30, 2], (98, 3))
        features[:, constant_index] = [1001, 7, 1][constant_index]
        paid = (features @ [0.4, 7, 90] + rng.normal(300, 20, 98)).round(2)
        design = np.column_stack([np.ones(98), features])
        fitted = design @ np.linalg.lstsq(design, paid)[0]
        expected[vehicle] = (
            paid.sum(),
            paid.sum(),
            np.sqrt(np.mean((paid - fitted) ** 2)),
        )
        for (weight, stops, is_long_haul), freight in zip(features, paid):
            fields = dict(
                peso=weight,
                entregas=stops,
                faixa=1 + 2 * is_long_haul,
                custo_frete=freight,
            )
            rows.append(
                {
                    "veiculo": vehicle,
                    **{name: str(value) for name, value in fields.items()},
                }
            )
    trips_path = Path(inputs(), "trips.parquet")
    trips_path.unlink()
    for part in range(files):
        write_source(trips_path / f"{part}.parquet", "trips", rows[part::files])
    actual = studies.trip_freight_model(spark, str(trips_path.parent)).collect()
    assert len(actual) == 3
    for row in actual:
        assert row[3:] == pytest.approx(expected[row.vehicle], rel=1e-9)


def test_risk_model_auc_and_calibration_on_held_out_days(spark, folders, tmp_path):
    scored = studies.redelivery_risk_model(
        spark, folders["large"], str(tmp_path)
    ).collect()
    expected = run_duckdb_query(
        """SELECT DISTINCT operator, day, customer,
                  (operator, day, customer) IN (SELECT (operator, day, customer)
                                                FROM {{redelivery_rows}})
           FROM {{delivery_rows}} QUALIFY max(day) OVER () - day < 60""",
        folders["large"],
    )
    assert sorted(row[:4] for row in scored) == sorted(expected)
    risks = np.array([r.risk for r in scored])
    failed = np.array([r.redelivered for r in scored])
    assert np.mean(risks[failed][:, None] > risks[~failed]) >= 0.68
    assert risks.mean() == pytest.approx(failed.mean(), rel=0.15)
    assert (tmp_path / "risk_model/metadata").is_dir()


def test_risk_model_has_no_leakage_from_held_out_labels_or_future_invoices(
    spark, inputs
):
    rng = random.Random(5)
    days = [str(date(2026, 1, 1) + timedelta(n)) for n in range(100)]
    deliveries = [(day, str(customer)) for day in days for customer in range(4)]
    invoices = [
        {"data_saida": day, "cod_cliente": customer} for day, customer in deliveries
    ]
    failures = [
        {"data_inclusao": d, "cod_cliente": c} for d, c in rng.sample(deliveries, 80)
    ]

    def predict_risks(**tables) -> list[float]:
        scored_df = studies.redelivery_risk_model(spark, inputs(**tables))
        return [
            row.risk
            for row in sorted(scored_df.filter(f"day < '{days[-1]}'").collect())
        ]

    perturbed_risks = predict_risks(
        invoices=invoices
        + [{"data_saida": days[-1], "cod_cliente": "1", "peso_bruto": 9e3}] * 30,
        occurrences=[row for row in failures if row["data_inclusao"] < days[40]],
    )
    assert predict_risks(invoices=invoices, occurrences=failures) == pytest.approx(
        perturbed_risks, rel=1e-9
    )


@pytest.mark.parametrize("days", [[], ["2026-03-10"], ["2025-03-10", "2026-03-10"]])
def test_risk_is_a_probability_with_little_or_no_history(spark, inputs, days):
    folder = inputs(invoices=[{"data_saida": day} for day in days])
    scored_df = studies.redelivery_risk_model(spark, folder)
    assert [0 < row.risk < 1 for row in scored_df.collect()] == [True] * min(
        1, len(days)
    )


@pytest.mark.parametrize("folder", ["odd", "large", "empty"])
def test_forecast_covers_every_test_day_and_beats_mean_baseline(spark, folders, folder):
    count_rows = run_duckdb_query(
        """SELECT (region, day), count(DISTINCT (customer_key, carrier_key))
           FROM {{volume_rows}} GROUP BY ALL""",
        folders[folder],
    )
    counts = dict(count_rows)
    forecasts = studies.delivery_forecast(spark, folders[folder]).collect()
    observed_days = [day for _, day in counts] or [date.today()]
    test_days = [max(observed_days) - timedelta(offset) for offset in range(28)]
    train_totals = defaultdict(int)
    for (region, day), deliveries in counts.items():
        if day < min(test_days):
            train_totals[region] += deliveries

    expected = [
        (r, day, counts.get((r, day), 0)) for r in train_totals for day in test_days
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    assert all(0 <= row.forecast < float("inf") for row in forecasts)
    for region, total in train_totals.items():
        train_mean = total / (min(test_days) - min(observed_days)).days
        if train_mean >= 50:
            region_rows = [row for row in forecasts if row.region == region]
            error = sum(abs(row.forecast - row.deliveries) for row in region_rows)
            assert error <= 0.3 * sum(
                abs(train_mean - row.deliveries) for row in region_rows
            )


def test_forecast_has_no_leakage_from_test_days(spark, inputs):
    history = [
        {"data_saida": str(date(2026, 1, 1) + timedelta(n))} for n in range(0, 70, 3)
    ]
    spike = [{"data_saida": "2026-03-01", "cod_cliente": str(n)} for n in range(50)]
    without_spike, with_spike = (
        collect_sorted_rows(
            studies.delivery_forecast(spark, inputs(invoices=rows)), "day", "forecast"
        )
        for rows in (history, history + spike)
    )
    assert without_spike == with_spike


@pytest.mark.parametrize("folder", ["odd", "sample", "large"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, folders, folder, tmp_path
):
    actual = sorted(
        studies.customer_segments(spark, folders[folder], str(tmp_path)).collect()
    )
    expected = run_duckdb_query(
        """SELECT customer_key, count(DISTINCT (day, carrier_key)) AS n, sum(weight)::DOUBLE / n
           FROM {{volume_rows}} WHERE customer_key != '' GROUP BY 1 ORDER BY 1""",
        folders[folder],
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])

    points = np.log1p(np.maximum([row[1:3] for row in actual], 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in actual])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert distances[np.arange(len(actual)), segments].sum() <= 0.4 * (points**2).sum()
    assert spark.read.parquet(f"{tmp_path}/segment_centres").count() == 5


@pytest.mark.parametrize(
    "weights",
    [
        [],
        [5, 5, 5],
        [1, 1, 9],
        [-1, 0, 3],
        [1] * 60 + [1.001, 1.002, 1.003, 1.004, 900],
    ],
)
def test_segment_count_is_capped_by_distinct_feature_values(spark, inputs, weights):
    rows = [
        {"cod_cliente": str(n), "peso_bruto": float(kg)} for n, kg in enumerate(weights)
    ]
    actual = studies.customer_segments(spark, inputs(invoices=rows)).collect()
    distinct_weights = {max(row.mean_weight, 0) for row in actual}
    assert {row.segment for row in actual} == set(range(min(5, len(distinct_weights))))
    assert len({(max(row.mean_weight, 0), row.segment) for row in actual}) == len(
        distinct_weights
    )
