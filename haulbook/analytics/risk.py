"""Predict delivery failure risk so that planners can confirm high-risk deliveries in advance."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize, materialize_with_metrics
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import aliased, project
from haulbook.staging.customers import join_channel_daily
from haulbook.staging.invoices import DELIVERY_KEY

HOLDOUT_DAYS = 60

CATEGORICAL_FEATURES = ("operator", "carrier", "channel", "weekday")
NUMERIC_FEATURES = ("log_documents", "log_weight", "log_customer_rate")
NUM_HASHED_FEATURES = 4096

# Numeric features are binned so the number of distinct examples stays bounded as history grows.
LOG_BIN_WIDTH = 0.25

# Customer failure rates are smoothed towards PRIOR_RATE, with PRIOR_DELIVERIES as the pseudocount.
PRIOR_RATE = 0.05
PRIOR_DELIVERIES = 15


def build_examples(
    deliveries: DataFrame,
    redeliveries: DataFrame,
    channels: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Build one labelled feature row per delivery; ``is_scored`` flags the latest ``holdout_days``.

    Customer failure rates use only earlier, non-holdout days to prevent target leakage in both
    training and holdout rows. Each customer has at most two rows per day.
    """
    delivery_totals = deliveries.groupBy(*DELIVERY_KEY).agg(
        *aliased(
            carrier="min(carrier_code)", documents="count(*)", weight="sum(weight)"
        )
    )
    failures = project(redeliveries, *DELIVERY_KEY, redelivered="true").distinct()
    labelled = delivery_totals.join(
        failures, ["customer", "day", "operator"], "left"
    ).fillna(False)
    outcomes, metrics = materialize_with_metrics(labelled, latest="max(day)")
    latest_day = F.lit(metrics["latest"]).cast("date")

    prior_days_window = (
        Window.partitionBy("customer")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history = (
        join_channel_daily(outcomes, channels)
        .withColumn("is_scored", F.datediff(latest_day, "day") < holdout_days)
        .withColumn("seen", F.expr("count_if(NOT is_scored)").over(prior_days_window))
        .withColumn(
            "failed",
            F.expr("count_if(redelivered AND NOT is_scored)").over(prior_days_window),
        )
    )
    relative_rate = (
        f"(failed / {PRIOR_RATE}D + {PRIOR_DELIVERIES}) / (seen + {PRIOR_DELIVERIES})"
    )
    log_features = {
        "log_documents": "ln(documents)",
        "log_weight": "log1p(greatest(double(weight), 0))",
        "log_customer_rate": f"ln({relative_rate})",
    }
    return project(
        history,
        *DELIVERY_KEY,
        "redelivered",
        "is_scored",
        "channel",
        carrier="string(carrier)",
        weekday="string(dayofweek(day))",
        **{
            name: f"rint({expr} / {LOG_BIN_WIDTH}) * {LOG_BIN_WIDTH}"
            for name, expr in log_features.items()
        },
    )


def train_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the non-holdout rows from ``build_examples``.

    Identical examples are aggregated into weighted rows so solver iterations do not rescan the
    history. One synthetic success and one synthetic failure, both with all-zero feature vectors,
    ensure a model with finite odds even when the history is empty or has a single class.
    """
    synthetic_ids = examples.sparkSession.range(2, numPartitions=1)
    synthetic_examples = project(
        synthetic_ids, redelivered="id = 1", **dict.fromkeys(NUMERIC_FEATURES, "0D")
    )
    history = union_by_name([examples.filter("NOT is_scored"), synthetic_examples])
    training = materialize(
        history.groupBy(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "redelivered").count()
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
    )
    labelled = training.withColumn("label", F.col("redelivered").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome of each holdout delivery in ``examples``."""
    predictions = model.transform(examples.filter("is_scored"))
    return project(
        predictions,
        *DELIVERY_KEY,
        "redelivered",
        risk=vector_to_array("probability")[1],
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None unless both classes are present."""
    if predictions.select("redelivered").distinct().count() < 2:
        return None
    labelled = project(predictions, "risk", label="double(redelivered)")
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
