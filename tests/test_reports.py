"""Edge-case tests for the business rules, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from haulbook import Settings
from haulbook.plans import (
    fleet,
    overview,
    quality,
    redeliveries,
    saving,
    staged,
    trips,
    volume,
)
from haulbook.reports.periods import filter_period
from tests.support import collect_sorted_rows


def filter_overall_period(report_df):
    return filter_period(report_df, "all")


def test_asof_join_matches_latest_departure_within_seven_days(spark, inputs):
    departures = {1: (11, 10, 3), 2: (3, 2), 3: (11, 2)}
    folder = inputs(
        invoices=[
            {"nff": nff, "data_saida": f"2026-03-{day:02}", "placa": f"day {day}"}
            for nff, days in departures.items()
            for day in days
        ],
        occurrences=[{"documento": nff} for nff in (1, 1, 2, 3)],
    )
    assert collect_sorted_rows(
        staged.asof_departure(spark, folder), "invoice_no", "gap_days", "plate"
    ) == [
        (1, 0, "DAY10"),
        (1, 0, "DAY10"),
        (2, 7, "DAY3"),
        (3, None, "(sem placa)"),
    ]


def test_departure_dedup_keeps_carrier_and_plate_from_first_row_per_day(spark, inputs):
    folder = inputs(
        invoices=[
            {"row_no": 9, "transportadora": "100"},
            {
                "row_no": 4,
                "transportadora": "200",
                "placa": None,
                "data_saida": "2026-03-10 18:00",
            },
            {"row_no": 1, "transportadora": "RETIRA"},
        ]
    )
    actual = collect_sorted_rows(
        staged.departures_dedup(spark, folder), "row_no", "carrier_code", "plate"
    )
    assert actual == [(4, 200, "(sem placa)")]


def test_carrier_filter_applies_after_attribution(spark, inputs):
    folder = inputs(
        invoices=[
            {"nff": 1, "transportadora": "300", "nome_transportadora": "DEPOT B"},
            {"nff": 2, "transportadora": "999"},
        ],
        occurrences=[
            {"documento": 1, "transp": "999", "desc_just": ""},
            {"documento": 2, "transp": "100"},
            {"documento": 3, "transp": "400.0", "cod_cliente": "8"},
            {"documento": 4, "transp": None},
            {"documento": 5, "transp": "300", "data_inclusao": "?"},
        ],
        customer_registry=[{}],
    )
    assert collect_sorted_rows(
        staged.redelivery_base(spark, folder), "carrier", "reason", "channel"
    ) == [
        ("COD 400", "FORA DE HORARIO", "(sem cadastro)"),
        ("FLEET B", "N/A", "RETAIL"),
    ]
    assert collect_sorted_rows(quality.dq_redelivery(spark, folder)) == [
        ("a", 5, 3, 2, 1, 1, 2, 1, 2),
        ("b", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_redelivery_counts_when_operators_share_a_customer_day(spark, inputs):
    folder = inputs(
        invoices=[{}, {}, {"empresa": 30}], occurrences=[{}, {}, {"empresa": "30"}]
    )
    columns = ("operator", "redeliveries", "deliveries", "redelivery_pct")
    assert collect_sorted_rows(
        filter_overall_period(redeliveries.redelivery_rate(spark, folder)), *columns
    ) == [
        ("a", 1, 1, 100.0),
        ("b", 1, 1, 100.0),
        ("both", 1, 2, 50.0),
    ]
    by_plate_df = filter_overall_period(redeliveries.redelivery_by_plate(spark, folder))
    assert collect_sorted_rows(by_plate_df, *columns)[-1] == ("both", 2, 2, 100.0)


def test_weight_band_uses_exact_sum_of_document_weights(spark, inputs):
    weights_by_customer = {
        1: [19.7, 0.1, 0.2],
        2: [20.01],
        3: [15, 15],
        4: [100],
        5: [100.01],
        6: [-1],
    }
    folder = inputs(
        occurrences=[
            {"cod_cliente": str(customer), "peso_liquido": float(weight)}
            for customer, weights in weights_by_customer.items()
            for weight in weights
        ]
    )
    bands_df = redeliveries.redelivery_weight_band(spark, folder).filter(
        "operator = 'a'"
    )
    assert dict(collect_sorted_rows(bands_df, "band", "redeliveries")) == {
        "0 a 20 kg": 2,
        "21 a 50 kg": 2,
        "51 a 100 kg": 1,
        "+ 101 kg": 1,
    }


def test_filter_values_are_in_dictionary_order(spark, inputs):
    expected = [
        " z",
        "10",
        "9",
        "a b",
        "agua",
        "Agua",
        "água",
        "ÁGUA",
        "aguas",
        "Zebra",
    ]
    folder = inputs(
        occurrences=[{"desc_just": reason} for reason in sorted(expected) * 2]
    )
    assert redeliveries.plate_filter_values(spark, folder).first().reasons == expected


def test_trip_aggregates_handle_null_vehicle_type_and_trip_id(spark, inputs):
    folder = inputs(
        trips=[{}, {"veiculo": None}, {"id_viagem": None}],
        trips_b=[{"id_viagem": None}],
    )
    grains_df = filter_overall_period(trips.trip_grains(spark, folder)).filter(
        "operator = 'both'"
    )
    assert collect_sorted_rows(grains_df, "vehicle", "vehicles", "weight") == [
        ("TOTAL", 2, 3200),
        ("VAN", 1, 2100),
    ]
    assert (
        dict(collect_sorted_rows(trips.trip_kpis(spark, folder), "scope", "trips"))[
            "both"
        ]
        == 3
    )


def test_targets_use_rounded_metrics_and_badges_use_unrounded_metrics(spark, inputs):
    folder = inputs(
        trips_b=[{"peso_total": "835", "capacidade": "1000", "frete": "563.62"}]
    )
    status_df = filter_overall_period(trips.target_status(spark, folder)).filter(
        "scope = 'b'"
    )
    assert collect_sorted_rows(status_df) == [
        ("b", "all", 84, 0, True, 0.67, 0.0, True)
    ]
    vehicles_df = filter_overall_period(
        trips.vehicle_table_with_total(spark, folder)
    ).filter("scope = 'b'")
    assert collect_sorted_rows(vehicles_df, "vehicle", "badge") == [
        ("TOTAL", None),
        ("VAN", "yellow"),
    ]


def test_shift_without_trips_has_null_occupancy_and_cost_status(spark, inputs):
    shifts_df = filter_overall_period(
        trips.shift_performance(spark, inputs(trips=[{}]))
    )
    assert collect_sorted_rows(shifts_df, "shift", "occupancy_pct", "cost_ok") == [
        ("both", 55.0, True),
        ("daytime", 55.0, True),
        ("evening", None, None),
    ]


def test_logs_available_routes_when_fresh_trips_are_missing(spark, inputs, caplog):
    trips.segment_grains(spark, inputs(trips=[{"rota": " frescal"}]))
    assert not caplog.records
    trips.segment_grains(spark, inputs(trips=[{"rota": "fresco"}, {}]))
    assert "['FRESCO', 'SETOR 1']" in caplog.text


def test_only_trip_metrics_fall_back_to_overall_period(spark, inputs):
    folder = inputs(
        trips=[{}], fleet_offered=[{"data_frota": "2026-03-11"}], occurrences=[{}]
    )
    kpis_df = filter_period(overview.period_kpis(spark, folder), "2026-03-11").filter(
        "operator = 'a'"
    )
    assert collect_sorted_rows(
        kpis_df, "is_fallback", "weight", "redeliveries", "offered"
    ) == [(True, 1100, 0, 1)]


def test_fleet_utilisation_on_day_without_offered_vehicles(spark, inputs):
    folder = inputs(fleet_offered=[{}], fleet_used=[{}, {"data_frota": "2026-03-11"}])
    assert collect_sorted_rows(
        fleet.fleet_utilisation(spark, folder), "period", "used"
    ) == [
        ("2026-03", 2),
        ("2026-03-10", 1),
        ("all", 2),
    ]
    carrier_df = fleet.fleet_table_with_total(spark, folder).filter("name = 'ALFA'")
    assert collect_sorted_rows(carrier_df, "period", "used") == [
        ("2026-03", 1),
        ("2026-03-10", 1),
        ("all", 2),
    ]


def test_planned_deliveries_group_by_normalised_vehicle_and_date(spark, inputs):
    folder = inputs(
        orders_planned=[
            {
                "data_saida": "45292.5",
                "carro_n": "03",
                "cidade": None,
                "peso_kg": "0.004",
            },
            {
                "data_saida": "2024-01-01",
                "carro_n": "3.0",
                "razao_social": "shop ltda\n",
            },
            {"data_saida": "2024-01-01", "carro_n": " 3", "peso_kg": "0.001"},
            {"carro_n": None},
        ]
    )
    assert collect_sorted_rows(trips.planned_deliveries(spark, folder)) == [
        (date(2024, 1, 1), "3", "SHOP LTDA", "", "SP", 100.01)
    ]


def test_geo_daily_classifies_areas_and_logs_operator_coverage(spark, inputs, caplog):
    folder = inputs(
        invoices=[
            {},
            {"cod_cep": "07000000", "nff": None},
            {"cidade": "vila nova ", "cod_cliente": "?"},
            {"cidade": "PRAIA ALTA", "transportadora": "300", "empresa": None},
        ]
    )
    with caplog.at_level(logging.INFO, "haulbook"):
        daily_df = redeliveries.geo_daily(spark, folder)
    assert collect_sorted_rows(
        daily_df, "operator", "block", "area", "deliveries", "invoices"
    ) == [
        ("a", "Capital", "Centro", 1, 1),
        ("a", "Capital", "Sem CEP", 1, 0),
        ("a", "RMSP", "Vila Nóva", 0, 1),
        ("b", "Litoral", "Praia Alta", 1, 1),
    ]
    assert "operator a: 1 deliveries in 3 areas" in caplog.text


def test_volume_keeps_codes_distinct_and_disambiguates_duplicate_names(spark, inputs):
    folder = inputs(
        invoices=[
            {"cod_cliente": "3.188"},
            {"cod_cliente": "3188.0", "transportadora": "200"},
            {"transportadora": None, "nome_transportadora": None, "uf": "sp"},
            {"nome_cliente": " own plant", "nome_transportadora": "UNSEEN"},
        ]
    )
    assert collect_sorted_rows(
        volume.volume_carriers(spark, folder), "carrier_id", "carrier_label"
    ) == [
        (0, "(SEM TRANSPORTADORA)"),
        (1, "ALFA (100)"),
        (2, "ALFA (200)"),
    ]
    assert collect_sorted_rows(
        volume.volume_locations(spark, folder), "customer_key", "region"
    ) == [
        ("3.188", "Sudeste"),
        ("3188", "Sudeste"),
        ("7", "(SEM REGIÃO)"),
    ]


def test_ranks_only_cities_with_positive_total_savings(spark, inputs):
    quotes = [
        ("itu", "900"),
        ("ITU ", "100"),
        ("BOA", "400"),
        ("ARA", "400"),
        ("MAU", "300"),
    ]
    folder = inputs(
        manifests=[
            {"cidade": city, "frete_fracionado": quote} for city, quote in quotes
        ]
    )
    assert collect_sorted_rows(
        filter_overall_period(saving.saving_top_cities(spark, folder))
    ) == [
        ("all", 1, "ITU", 400, 100),
        ("all", 2, "ARA", 100, 25),
        ("all", 3, "BOA", 100, 25),
    ]


def test_break_even_uses_total_manifest_weight_per_vehicle(spark, inputs):
    columns = (
        "num_romaneio",
        "peso_bruto",
        "qtd_veiculos",
        "frete_dedicado",
        "frete_fracionado",
    )
    records = [
        ("1", "50", "1", "300", "350"),
        ("2", "500", "2", "600", "400"),
        ("3", "200", "1", "300", "200"),
        ("3", "100", None, None, "200"),
    ]
    rows = [
        *(dict(zip(columns, record)) for record in records),
        {"modelo_veiculo": "VUC"},
    ]
    assert collect_sorted_rows(
        saving.dedicated_break_even(spark, inputs(manifests=rows))
    ) == [
        ("VAN", 3, -50, 300, 2, 150),
        ("VUC", 1, 100, 0, 0, 0),
    ]


@pytest.mark.parametrize(("step", "limit"), [(100, 70_100), (5000, 75_000)])
def test_break_even_distinguishes_very_heavy_loads(spark, inputs, step, limit):
    loss_row = {"peso_bruto": "70000", "frete_dedicado": "1200"}
    saving_row = {
        "num_romaneio": "2",
        "peso_bruto": "90000",
        "frete_fracionado": "1300",
    }
    folder = inputs(manifests=[loss_row, saving_row])
    settings = Settings(break_even_step_kg=step)
    result_df = saving.dedicated_break_even(spark, folder, settings)
    assert collect_sorted_rows(result_df) == [("VAN", 2, 200, limit, 1, 800)]


@pytest.mark.parametrize("window", [0, 7])
def test_departure_gaps_report_cumulative_match_rate_beyond_configured_window(
    spark, inputs, window
):
    day_carrier_pairs = [
        ("10", "100"),
        ("10", "200"),
        ("19", "100"),
        ("25", "100"),
        ("09", "100"),
    ]
    rows = [
        {"data_inclusao": f"2026-03-{day}", "transp": carrier}
        for day, carrier in day_carrier_pairs
    ]
    departures = [{}, {"data_saida": "2026-03-26"}]
    folder = inputs(invoices=departures, occurrences=[*rows, *[{"documento": 2}] * 3])
    gaps_df = quality.departure_gaps(
        spark, folder, Settings(departure_window_days=window)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("a", None, 3, 0, False, None),
        ("a", -1, 1, 0, False, None),
        ("a", 0, 2, 1, True, 25),
        ("a", 15, 1, 0, False, 50),
        ("a", 9, 1, 0, False, 37.5),
    ]


def test_low_volume_check_flags_day_missing_from_all_sources(spark, inputs):
    wednesdays = ["2026-03-04", "2026-03-11", "2026-03-25", "2026-04-01", "2026-04-08"]
    low_volume_df = quality.low_volume_source_days(
        spark, inputs(trips=[{"data_rota": d} for d in wednesdays])
    )
    assert collect_sorted_rows(low_volume_df) == [(date(2026, 3, 18), "trips_a", 0, 1)]


def test_writes_all_routes_to_parquet_when_fresh_trips_are_missing(
    spark, inputs, caplog
):
    trips.segment_grains(spark, inputs(trips=[{"rota": f"R{n}"} for n in range(300)]))
    path = caplog.text.partition("all 300 routes found are listed in ")[2].partition(
        ", "
    )[0]
    assert collect_sorted_rows(spark.read.parquet(path)) == sorted(
        (f"R{n}",) for n in range(300)
    )


def test_low_volume_check_flags_missing_day_but_ignores_inactive_weekdays(
    spark, inputs
):
    mondays = ["2026-03-02", "2026-03-09", "2026-03-16"]
    folder = inputs(
        trips=[{"data_rota": day} for day in (*mondays, "2026-03-08")],
        invoices=[{"data_saida": day} for day in mondays[1:] * 3],
    )
    low_volume_df = quality.low_volume_source_days(spark, folder)
    assert collect_sorted_rows(low_volume_df) == [
        (date(2026, 3, 2), "invoices_a", 0, 3)
    ]


def test_custom_settings_override_defaults(spark, inputs):
    folder = inputs(
        invoices=[{"uf": "MG", "empresa": 105, "data_saida": "2026-03-01"}, {}],
        occurrences=[{"uf": "MG", "empresa": "105", "motivo": 5, "transp": None}, {}],
        trips=[{}],
    )
    settings = Settings(
        home_state="MG",
        company_a="105",
        redelivery_motive=5,
        departure_window_days=9,
        weight_factor=1.125,
    )
    rates_df = filter_overall_period(
        redeliveries.redelivery_by_carrier(spark, folder, settings)
    )
    assert collect_sorted_rows(rates_df.filter("operator = 'a'")) == [
        ("a", "all", "ALFA", 1, 1, 100.0)
    ]
    assert staged.stage_trips(spark, folder, settings).first().weight == 1125


def test_reports_work_without_any_rules(spark, inputs):
    folder = inputs(rules=[], invoices=[{}], occurrences=[{}])
    assert redeliveries.redelivery_by_carrier(spark, folder).isEmpty()
    assert collect_sorted_rows(
        redeliveries.classify_location(spark, folder), "block"
    ) == [("Interior",)]
    assert collect_sorted_rows(quality.dq_volume(spark, folder)) == [
        ("no_region", "SP", 1)
    ]


@pytest.mark.parametrize(
    ("period", "count"), [("2026-03-31", 1), ("2026-03", 2), ("all", 3)]
)
def test_daily_tables_can_be_filtered_by_any_period(spark, inputs, period, count):
    days = ("2026-03-01", "2026-03-31", "2026-04-01")
    detail_df = saving.saving_detail(
        spark, inputs(manifests=[{"data_saida": day} for day in days])
    )
    assert filter_period(detail_df, period).count() == count
