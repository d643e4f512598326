"""Customer segmentation by delivery frequency and mean delivery weight."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import ratio
from haulbook.operators.execution import materialize_with_metrics
from haulbook.operators.rollup import sum_by_keys
from haulbook.operators.rows import aliased, project
from haulbook.reports.volume import DELIVERY_KEY

NUM_SEGMENTS = 5
FEATURES = {
    "frequency": "log1p(deliveries)",
    "heaviness": "log1p(greatest(mean_weight, 0))",
}

# In standard deviations. Features are log-scaled, so their range bounds the number of grid cells.
GRID_STEP = 0.02

Centroid = tuple[float, float]


def build_customer_profiles(volume: DataFrame) -> DataFrame:
    """Compute delivery count, mean weight and standardised log features per non-empty customer key."""
    deliveries = sum_by_keys(
        volume.filter("customer_key != ''"), DELIVERY_KEY, ["weight"]
    )
    totals = deliveries.groupBy("customer_key").agg(
        *aliased(deliveries="count(*)", mean_weight=ratio("sum(weight)", "count(*)"))
    )
    stat_exprs = {
        name: f"array(avg({expr}), stddev_pop({expr}))"
        for name, expr in FEATURES.items()
    }
    customers, feature_stats = materialize_with_metrics(totals, **stat_exprs)
    return customers.withColumns(
        {
            name: (F.expr(FEATURES[name]) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in feature_stats.items()
        }
    )


def fit_centroids(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> list[Centroid]:
    """Fit k-means centroids and return them in ascending order of delivery frequency.

    No cluster is empty. Fewer than ``num_segments`` are returned only if there are too few
    distinct profiles.
    """
    centroids = _drop_empty_clusters(
        customers, _fit_grid_kmeans(customers, num_segments)
    )
    while 0 < len(centroids) < num_segments:
        distances = project(
            customers, *FEATURES, misfit=F.array_min(_squared_distances(centroids))
        )
        farthest = (
            distances.filter("misfit > 0").orderBy(F.desc("misfit"), *FEATURES).first()
        )
        if farthest is None:
            break
        centroids = _drop_empty_clusters(
            customers, [*centroids, tuple(farthest[name] for name in FEATURES)]
        )
    return sorted(centroids)


def _fit_grid_kmeans(customers: DataFrame, num_segments: int) -> list[Centroid]:
    """Run weighted k-means on a fine grid to avoid rescanning customers on each iteration."""
    grid = customers.groupBy(
        *(F.expr(f"floor({name} / {GRID_STEP}D)") for name in FEATURES)
    )
    means = F.array(*map(F.avg, FEATURES))
    cells, metrics = materialize_with_metrics(
        grid.agg(*aliased(mean=means, customers="count(*)")), size="count(*)"
    )
    if metrics["size"] <= num_segments:
        return [tuple(cell.mean) for cell in cells.collect()]
    kmeans = KMeans(
        k=num_segments, weightCol="customers", maxIter=60, tol=0.005, seed=1
    )
    model = kmeans.fit(project(cells, "customers", features=array_to_vector("mean")))
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def build_centroid_table(spark: SparkSession, centroids: list[Centroid]) -> DataFrame:
    """Return one row per centroid, in standardised units."""
    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(centroid_array).alias("segment", "centre")
    )
    return project(
        rows, "segment", **{name: f"centre[{i}]" for i, name in enumerate(FEATURES)}
    )


def assign_segments(customers: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid."""
    distances = _squared_distances(centroids)
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _squared_distances(centroids: list[Centroid]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)")


def _drop_empty_clusters(
    customers: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    assigned_segments = (
        assign_segments(customers, centroids).select("segment").distinct().collect()
    )
    return [centroids[row.segment] for row in sorted(assigned_segments)]
