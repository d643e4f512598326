"""Tie and boundary tests for rankings, reviews and sequences, using hand-computed results."""

from __future__ import annotations

from datetime import date

from haulbook.plans import overview, quality, redeliveries, saving, studies, trips
from tests.support import assert_same_rows, collect_sorted_rows

OPERATOR_A_OVERALL_FILTER = "period = 'all' AND operator = 'a'"


def make_failure_row(customer: int, reason: str | None = "X", **overrides) -> dict:
    return {"cod_cliente": str(customer), "desc_just": reason, **overrides}


def test_customer_is_counted_once_per_reason(spark, inputs):
    rows = [
        make_failure_row(1, "A"),
        make_failure_row(1, "A"),
        make_failure_row(1, "B"),
        make_failure_row(2, "A"),
        make_failure_row(3, None),
    ]
    result_df = redeliveries.redelivery_by_reason(
        spark, inputs(occurrences=rows)
    ).filter(OPERATOR_A_OVERALL_FILTER)
    assert collect_sorted_rows(result_df) == [
        ("a", "all", "A", 2, 66.67),
        ("a", "all", "B", 1, 33.33),
    ]


def test_top_n_breaks_ties_at_cutoff_by_name(spark, inputs):
    rows = [make_failure_row(1, f"R{n:02}") for n in range(49)] + [
        make_failure_row(2, "R48")
    ]
    folder = inputs(
        occurrences=rows
        + [make_failure_row(3, f"R{n:02}", transp="200") for n in (48, 47)]
    )
    reasons_df = redeliveries.top_reasons(spark, folder).filter(
        OPERATOR_A_OVERALL_FILTER
    )
    assert collect_sorted_rows(reasons_df, "position", "reason", "share_pct") == [
        (1, "R48", 5.77),
        (2, "R47", 3.85),
        *((n + 3, f"R{n:02}", 1.92) for n in range(6)),
    ]
    carrier_reasons_df = redeliveries.top_carrier_reasons(spark, folder).filter(
        OPERATOR_A_OVERALL_FILTER
    )
    boundary_ranks_df = carrier_reasons_df.filter("position = 1 OR position >= 49")
    assert collect_sorted_rows(boundary_ranks_df, "position", "carrier", "reason") == [
        (1, "COD 100", "R48"),
        (49, "COD 100", "R47"),
        (50, "COD 200", "R47"),
    ]


def test_channel_report_sums_out_of_hours_weight_separately(spark, inputs):
    folder = inputs(
        customer_registry=[{}, {"cod_cliente": "8"}],
        invoices=[{}, {}, {"cod_cliente": "8"}],
        occurrences=[{}, make_failure_row(7, peso_liquido=30.0), make_failure_row(9)],
    )
    assert collect_sorted_rows(
        redeliveries.redelivery_by_channel(spark, folder).filter(
            OPERATOR_A_OVERALL_FILTER
        )
    ) == [
        ("a", "all", "(sem cadastro)", 1, 10, 10, 0, 0, 0, 0),
        ("a", "all", "RETAIL", 1, 40, 40, 1, 10, 2, 50),
    ]


def test_plate_deliveries_include_only_plates_with_a_redelivery_reason(spark, inputs):
    same_plate_rows = [
        {},
        {"placa": "aaa 0001"},
        {"cod_cliente": "8"},
        {"data_saida": "2026-01-05"},
    ]
    folder = inputs(
        invoices=[*same_plate_rows, {"nff": 2, "placa": "B"}, {"empresa": 30}],
        occurrences=[{}, make_failure_row(7, None, documento=2)],
    )
    assert collect_sorted_rows(redeliveries.plate_deliveries(spark, folder)) == [
        ("a", date(2026, 1, 5), "ALFA", "AAA0001", 1),
        ("a", date(2026, 3, 10), "ALFA", "AAA0001", 2),
    ]


def test_tied_rates_share_rank_and_trend_is_null_after_missing_month(spark, inputs):
    beta = {"transportadora": "200", "nome_transportadora": "BETA"}
    gama = {"transportadora": "400", "nome_transportadora": "GAMA"}
    march_invoices = [
        {},
        {"cod_cliente": "8"},
        beta | {"cod_cliente": "1"},
        gama | {"cod_cliente": "2"},
    ]
    folder = inputs(
        invoices=[
            *march_invoices,
            {"data_saida": "2026-02-01"},
            beta | {"data_saida": "2026-01-31"},
        ],
        occurrences=[make_failure_row(7, "a"), make_failure_row(7, "Z")],
        fleet_offered=[{}, {}],
        fleet_used=[{}],
    )
    assert collect_sorted_rows(
        overview.carrier_scorecard(spark, folder).filter("month_key = '2026-03'")
    ) == [
        ("2026-03", "ALFA", 2, 1, 50, 0, "Z", 2, 1, 3),
        ("2026-03", "BETA", 1, 0, 0, None, None, 0, 0, 1),
        ("2026-03", "GAMA", 1, 0, 0, None, None, 0, 0, 1),
    ]


def test_dedicated_loads_add_to_operator_a_and_null_id_trips_count_only_overall(
    spark, inputs
):
    folder = inputs(
        trips=[{"entregas": "2.5"}],
        trips_b=[{"id_viagem": None}],
        orders_dedicated=[{}, {}, {"razao_social": "BAR"}],
    )
    result_df = trips.kpi_shared_dedicated(spark, folder).filter(
        "period != '2026-03-10'"
    )
    total_columns = (
        "dedicated_vehicles",
        "total_vehicles",
        "total_deliveries",
        "total_weight",
    )
    assert collect_sorted_rows(result_df, "operator", "period", *total_columns) == [
        ("a", "2026-03", 1, 2, 4.5, 1400),
        ("a", "all", 1, 2, 4, 1400),
        ("b", "2026-03", None, 0, 5, 1000),
        ("b", "all", None, 1, 5, 1000),
        ("both", "2026-03", 1, 2, 9.5, 2400),
        ("both", "all", 1, 3, 9, 2400),
    ]


def test_same_day_departures_count_as_one_attempt(spark, inputs):
    departures = [(1, "100"), (1, "300"), (3, "200"), (12, "100")]
    rows = [
        {"data_saida": f"2026-03-{day:02}", "transportadora": code}
        for day, code in departures
    ]
    result_df = studies.invoice_attempts(
        spark, inputs(invoices=[*rows, {"nff": 2}, {"nff": 2}])
    )
    assert collect_sorted_rows(result_df) == [
        ("09", 1, 7, 3, date(2026, 3, 1), date(2026, 3, 12), 100, 100, 2, 9)
    ]


def test_episode_ends_only_when_gap_exceeds_seven_days(spark, inputs):
    rows = [
        {"data_inclusao": day} for day in ("2026-02-25", "2026-02-25", "2026-03-12")
    ]
    folder = inputs(
        occurrences=[
            *rows,
            make_failure_row(7, None, data_inclusao="2026-03-04", transp="200"),
        ]
    )
    result_df = studies.customer_redelivery_episodes(spark, folder)
    assert collect_sorted_rows(result_df) == [
        (7, date(2026, 2, 25), date(2026, 3, 4), 2, 2, 1, 30)
    ]


def test_duplicate_detection_uses_null_safe_equality_on_all_columns(spark, inputs):
    row_with_nulls = {"nff": None, "data_saida": None, "valor_total": None}
    rows = [
        {"placa": "other"},
        {},
        {},
        {},
        {"observacao": ""},
        row_with_nulls,
        row_with_nulls,
    ]
    assert collect_sorted_rows(
        quality.repeated_invoices(spark, inputs(invoices=rows))
    ) == [
        (2, "09", 1, date(2026, 3, 10), 3, 20, 100),
        (6, "09", None, None, 2, 10, 0),
    ]


def test_savings_round_to_cents_before_summing_and_relative_pct_has_a_minimum(
    spark, inputs
):
    quotes = [("VAN", "700"), ("VUC", "100"), ("TOCO", "300.005"), ("TOCO", "300.005")]
    folder = inputs(
        manifests=[{"modelo_veiculo": v, "frete_fracionado": q} for v, q in quotes]
    )
    kpis_df = saving.saving_kpis(spark, folder).filter("period = 'all'")
    metrics = collect_sorted_rows(kpis_df, "saving", "saving_per_kg", "reduction_pct")
    assert_same_rows(metrics, [(200.02, 200.02 / 400, 20002 / 1400.02)])
    by_vehicle_df = saving.saving_by_vehicle(spark, folder).filter("period = 'all'")
    assert collect_sorted_rows(by_vehicle_df, "vehicle", "saving", "relative_pct") == [
        ("TOCO", 0.02, 2),
        ("TT", 200.02, None),
        ("VAN", 400, 100),
        ("VUC", -200, 50),
    ]


def test_target_review_evaluates_rounded_metrics_and_includes_previous_month(
    spark, inputs
):
    march_trip = {"peso_total": "1670", "frete": "1127.25"}
    folder = inputs(trips_b=[march_trip, {"data_rota": "2026-02-10"}])
    review_df = overview.target_review_report(spark, folder)
    march_df = review_df.filter("operator = 'b' AND month_key = '2026-03'")
    assert_same_rows(
        collect_sorted_rows(
            march_df, "section", "figure", "previous_figure", "target", "on_target"
        ),
        [
            ("cost_per_kg", 0.675, 0.5, 0.67, False),
            ("occupancy", 83.5, 50.0, 84.0, True),
        ],
    )


def test_executive_report_compares_fresh_routes_with_other_routes(spark, inputs):
    full_load_trip = {"rota": " frescal", "capac": "1100", "custo_frete": "737"}
    high_cost_trip = {
        "rota": "FRESCAL",
        "data_rota": "2026-03-11",
        "capac": "3300",
        "custo_frete": "913",
    }
    report_df = overview.fresh_route_executive_report(
        spark, inputs(trips=[full_load_trip, high_cost_trip, {}, {}])
    )
    assert collect_sorted_rows(report_df.filter("period = 'all'")) == [
        ("all", 2, 2, 20, 2200, 1650, 50, 10, 50, 55, 1, 0.75, 0.5, 1, 176)
    ]
