"""Source row count reconciliation and quarantine of rejected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.execution import new_scratch_path, run_concurrently
from haulbook.operators.rollup import merge_measures, union_by_name
from haulbook.operators.rows import project
from haulbook.reports import quality
from haulbook.sources.layouts import LAYOUTS
from haulbook.sources.store import write_table
from haulbook.sources.tables import read_table
from haulbook.staging.inputs import Inputs


def dq_source_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count each source's rows by validation outcome and quarantine the rejected rows.

    Rejected counts are read back from the quarantine tables, so each cell is parsed only once.
    """
    output = output or new_scratch_path(spark, "source_rows")
    inputs = Inputs(spark, folder).require(*LAYOUTS)

    def quarantine_and_count(source: str) -> DataFrame:
        source_df = read_table(
            spark, inputs.folder, LAYOUTS[source], with_original=True
        )
        rejected = quality.with_validation_outcome(source, source_df).filter(
            f"outcome != '{quality.KEPT}'"
        )
        raw_columns = F.inline(
            F.array(F.col("original").withField("outcome", F.col("outcome")))
        )
        quarantined = write_table(
            rejected.select(raw_columns), f"{output}/quarantine/{source}"
        )
        adjustments = (
            f"stack(2, outcome, 1L, '{quality.KEPT}', -1L) AS (outcome, row_count)"
        )
        base_counts = project(source_df, outcome=f"'{quality.KEPT}'", row_count="1L")
        return union_by_name(
            [base_counts, quarantined.selectExpr(adjustments)]
        ).withColumn("source", F.lit(source))

    counts = run_concurrently(
        spark, {source: partial(quarantine_and_count, source) for source in LAYOUTS}
    )
    return merge_measures(["source", "outcome"], *counts.values()).filter(
        "row_count > 0"
    )
