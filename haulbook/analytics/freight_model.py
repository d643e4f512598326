"""Linear regression of trip freight cost, fitted per vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions import cells
from haulbook.functions.periods import month_key
from haulbook.operators.joins import join_lookups
from haulbook.operators.least_squares import fit_per_group
from haulbook.operators.rows import aliased, project

FEATURES = ("weight", "stops", "long_haul")
MIN_TRIPS = 10


def filter_priced_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with positive weight and freight and a distance band; normalise vehicle types."""
    return project(
        trips.filter("weight > 0 AND freight > 0 AND km_band IS NOT NULL"),
        "weight",
        "stops",
        "freight",
        vehicle=cells.clean("vehicle"),
        month_key=month_key(),
        long_haul="IF(km_band = 'long', 1, 0)",
    )


def fit(priced_trips: DataFrame) -> DataFrame:
    """Fit an intercept and feature coefficients per vehicle type; rare types use their mean."""
    return fit_per_group(priced_trips, "vehicle", FEATURES, "freight", MIN_TRIPS)


def compare_actual_to_expected(priced_trips: DataFrame, models: DataFrame) -> DataFrame:
    """Compare actual and predicted freight cost per vehicle type and month."""
    prediction_sql = " + ".join(
        ["intercept", *(f"per_{name} * {name}" for name in FEATURES)]
    )
    grouped = join_lookups(priced_trips, (models, ["vehicle"])).groupBy(
        "vehicle", "month_key"
    )
    return grouped.agg(
        *aliased(
            trips="count(*)",
            freight="sum(freight)",
            expected_freight=f"sum({prediction_sql})",
            rmse=f"sqrt(avg(pow(freight - ({prediction_sql}), 2)))",
        )
    )
