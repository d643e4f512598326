"""Freight saving job: compute the cost avoided by dedicated vehicles from the manifest sheet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs.runlog import logged_run
from haulbook.reports import saving
from haulbook.sources.headers import SourceError
from haulbook.staging.inputs import Inputs

log = logging.getLogger(__name__)


def freight_saving_job(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the manifest detail, monthly savings and vehicle types; return the monthly savings.

    Nothing is written unless the sheet has the required columns and at least one row with a valid
    date. A rerun overwrites every table.
    """
    with logged_run(spark, "freight_saving", output) as run:
        inputs = Inputs(spark, folder)
        manifests = inputs.manifests
        if manifests.isEmpty():
            raise SourceError("manifests: no row has a valid date")
        run.begin()
        tables = run.write_all(
            {
                "saving_detail": lambda: saving.detail(manifests),
                "saving_monthly": lambda: saving.monthly(manifests),
                "vehicle_types": lambda: manifests.select("vehicle")
                .distinct()
                .orderBy("vehicle"),
            }
        )
        undated_count = (
            inputs.source("manifests").count() - run.row_counts["saving_detail"]
        )
        run.note(undated_rows=undated_count)
        if undated_count:
            log.warning(
                "manifests: dropped %d rows without a valid date", undated_count
            )
        return tables["saving_monthly"]
