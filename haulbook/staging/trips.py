"""Both operators' trip sheets as one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import project, with_required_columns
from haulbook.settings import Settings

TRIP_SUM_COLUMNS = ("weight", "capacity", "freight", "stops")
TRIP_MEASURES = ("trips", "vehicles", *TRIP_SUM_COLUMNS)


def trips_of_a(schedule: DataFrame, settings: Settings) -> DataFrame:
    """Parse operator a's dated trips. Schedule rows without an id are notes and are dropped.

    Distance classes 1 and 2 are 'short' (up to 100 km), and 3 and above are 'long'.
    """
    trips = with_required_columns(
        schedule.filter("id_viagem IS NOT NULL"), day=cells.day("data_rota")
    )
    return project(
        trips.withColumn("distance", cells.amount("faixa")),
        operator="'a'",
        trip_id="id_viagem",
        day="day",
        vehicle="veiculo",
        weight=cells.amount("peso") * F.lit(settings.weight_factor),
        capacity=cells.amount("capac"),
        freight=cells.amount("custo_frete"),
        stops=cells.amount("entregas"),
        km_band="CASE WHEN distance IN (1, 2) THEN 'short' WHEN distance >= 3 THEN 'long' END",
        route=cells.clean("rota"),
        driver=cells.clean("motorista"),
    )


def parse_operator_b_trips(sheet: DataFrame) -> DataFrame:
    """Parse operator b's dated trips, with or without an id. Its sheet has no distance or route."""
    return project(
        with_required_columns(sheet, day=cells.day("data_rota")),
        operator="'b'",
        trip_id="id_viagem",
        day="day",
        vehicle="tipo_equipamento",
        weight=cells.amount("peso_total"),
        capacity=cells.amount("capacidade"),
        freight=cells.amount("frete"),
        stops=cells.amount("numero_paradas"),
    )


def union_operator_trips(
    schedule: DataFrame, sheet_b: DataFrame, settings: Settings
) -> DataFrame:
    """Union both operators' trips, keeping duplicate rows and ids."""
    return union_by_name(
        [trips_of_a(schedule, settings), parse_operator_b_trips(sheet_b)]
    )


def trip_facts(trips: DataFrame, settings: Settings) -> DataFrame:
    """Build additive trip measures with a route segment. Only trips with an id count as vehicles."""
    is_evening = F.col("route") == settings.evening_route
    segment = (
        F.when(
            is_evening & (F.col("driver") == settings.evening_tl_label), "evening_tl"
        )
        .when(is_evening, "evening")
        .when(F.col("route") == settings.fresh_route, "fresh")
    )
    return project(
        trips,
        "operator",
        "day",
        "vehicle",
        "km_band",
        *TRIP_SUM_COLUMNS,
        segment=segment,
        trips="1L",
        vehicles="IF(trip_id IS NULL, 0L, 1L)",
    )
