"""Sequence analysis, estimation and modelling queries. Those that write data take an output folder."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from haulbook.analytics import (
    carrier_mix,
    estimates,
    forecast,
    freight_model,
    identity,
    risk,
    segments,
    sequences,
)
from haulbook.functions.exact import published
from haulbook.operators.execution import materialize, new_scratch_path
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.files import Journal
from haulbook.sources.store import write_table
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import INVOICE_NO_FIRST_KEY, departures

log = logging.getLogger(__name__)


def _resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output}/{name}" if output else new_scratch_path(spark, name)


def invoice_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise attempts, wait times and carrier changes for invoices dispatched on multiple days."""
    invoices = Inputs(spark, folder).source("invoices")
    return sequences.invoice_attempts(
        departures(invoices, together=INVOICE_NO_FIRST_KEY)
    )


def customer_redelivery_episodes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each customer's redeliveries into episodes to separate recurring and one-off failures."""
    return published(
        sequences.find_redelivery_episodes(Inputs(spark, folder, settings).redeliveries)
    )


def approx_customer_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct customers and deliveries per region and period."""
    inputs = Inputs(spark, folder)
    sketches = estimates.build_daily_sketches(inputs.volume, inputs.rules)
    return estimates.estimate_distinct_counts(
        write_table(sketches, _resolve_output_path(spark, output, "reach_summaries"))
    )


def approx_delivery_weight_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate delivery weight quantiles by channel, for choosing weight bands and vehicles."""
    inputs = Inputs(spark, folder, settings)
    return estimates.estimate_weight_quantiles(inputs.deliveries, inputs.channels)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter customers, invoices and plates that could distort the export's totals."""
    return estimates.find_heavy_hitters(Inputs(spark, folder).source("invoices"))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer codes transitively linked by shared addresses, for registry cleanup."""
    return identity.resolve_customer_identities(
        Inputs(spark, folder).source("invoices")
    )


def carrier_mix_adjusted_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each carrier's redelivery rate, adjusted for its customer mix."""
    inputs = Inputs(spark, folder, settings)
    return carrier_mix.compute_adjusted_rates(inputs.redeliveries, inputs.deliveries)


def trip_freight_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save a price model per vehicle type, then compare monthly actual and expected freight."""
    priced_trips = materialize(
        freight_model.filter_priced_trips(Inputs(spark, folder, settings).trips_of_a)
    )
    models = write_table(
        freight_model.fit(priced_trips),
        _resolve_output_path(spark, output, "freight_models"),
    )
    return published(freight_model.compare_actual_to_expected(priced_trips, models))


def redelivery_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a redelivery risk model, then reload it to score the latest 60 days."""
    inputs = Inputs(spark, folder, settings)
    examples = materialize(
        risk.build_examples(inputs.deliveries, inputs.redeliveries, inputs.channels)
    )
    model_path = _resolve_output_path(spark, output, "risk_model")
    risk.train_risk_model(examples).write().overwrite().save(model_path)
    predictions = materialize(risk.score(PipelineModel.load(model_path), examples))
    auc = risk.area_under_roc(predictions)
    log.info("redelivery risk: area under the ROC curve %s", auc)
    Journal(spark, f"{model_path}_evaluations").append({"area_under_roc": auc})
    return predictions


def delivery_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest each region's delivery forecast, holding out the latest four weeks."""
    inputs = Inputs(spark, folder)
    backtest_results = materialize(
        forecast.backtest(
            forecast.build_daily_delivery_series(inputs.volume, inputs.rules)
        )
    )
    errors = write_table(
        forecast.compute_forecast_errors(backtest_results),
        _resolve_output_path(spark, output, "forecast_errors"),
    )
    for row in sorted(errors.collect()):
        log.info(
            "forecast of %s: %d deliveries, off by %.0f (the average is off by %.0f)",
            *row,
        )
    return backtest_results.drop("average")


def customer_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by delivery frequency and weight.

    The segments inform the choice between shared and dedicated service.
    """
    profiles = segments.build_customer_profiles(Inputs(spark, folder).volume)
    centroids = segments.fit_centroids(profiles)
    write_table(
        segments.build_centroid_table(spark, centroids),
        _resolve_output_path(spark, output, "segment_centres"),
    )
    return segments.assign_segments(profiles, centroids).drop(*segments.FEATURES)
