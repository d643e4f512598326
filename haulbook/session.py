"""SparkSession setup with defaults tuned for the haulbook jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet is much larger in memory than on disk, which affects broadcast join size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The main job compiles several hundred classes, many of them shared between its reports.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job ships custom classes, and a per-session class loader slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("haulbook").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
