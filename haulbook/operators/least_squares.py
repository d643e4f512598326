"""Per-group ordinary least squares, computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulbook.operators.rows import aliased, project

# A feature is collinear if the earlier ones leave less than this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11

# Rounding error from merging partial aggregates stays well below this share of the mean square.
NOISE_TOLERANCE = 1e-20


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    min_rows: int = 0,
) -> DataFrame:
    """Fit OLS per group, returning ``observations``, ``intercept`` and ``per_<feature>`` slopes.

    Only means and covariances are shuffled, so group size does not matter. The normal equations
    are solved by Gauss-Jordan elimination using column expressions. A constant or collinear
    feature gets coefficient 0, which leaves the fitted values unchanged. A group with fewer than
    ``min_rows`` rows gets an intercept-only fit (its mean).
    """
    terms = [*features, target]
    means = {f"mean_{term}": f"avg(double({term}))" for term in terms}
    thresholds = {f"floor_{name}": _pivot_threshold(name) for name in features}
    matrix = {
        f"{row}_{term}": f"covar_pop({row}, {term})"
        for row in features
        for term in terms
    }
    moments = aliased(observations="count(*)", **means, **thresholds, **matrix)
    solved = df.groupBy(group_col).agg(*moments)
    passthrough_cols = [group_col, "observations", *means, *thresholds]

    for pivot in features:
        can_pivot = f"observations >= {min_rows} AND {pivot}_{pivot} > floor_{pivot}"
        scaled = {
            term: f"IF({can_pivot}, {pivot}_{term} / {pivot}_{pivot}, 0)"
            for term in terms
        }
        matrix = {
            f"{row}_{term}": (
                value if row == pivot else f"{row}_{term} - {row}_{pivot} * {value}"
            )
            for row in features
            for term, value in scaled.items()
        }
        solved = project(solved, *passthrough_cols, **matrix)

    mean_contribution = " + ".join(
        f"{name}_{target} * mean_{name}" for name in features
    )
    slopes = {f"per_{name}": f"{name}_{target}" for name in features}
    intercept = f"mean_{target} - ({mean_contribution})"
    return project(solved, group_col, "observations", intercept=intercept, **slopes)


def _pivot_threshold(feature: str) -> str:
    """Return SQL for the residual variance a feature must exceed; null for a constant feature."""
    collinearity = f"{COLLINEARITY_TOLERANCE} * covar_pop({feature}, {feature})"
    noise = f"{NOISE_TOLERANCE} * avg(pow({feature}, 2))"
    return f"IF(min({feature}) < max({feature}), {collinearity} + {noise}, NULL)"
