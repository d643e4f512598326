"""Registry of the queries and jobs that run on an input directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from haulbook.jobs.audit import dq_source_rows
from haulbook.jobs.distribution import distribution_report_job
from haulbook.jobs.document import report_json_document
from haulbook.jobs.exports import latest_month_series, record_set_export
from haulbook.jobs.page_data import saving_data_export, volume_data_export
from haulbook.jobs.period_report import stored_period_report
from haulbook.jobs.reconciliation import report_reconciliation
from haulbook.jobs.saving import freight_saving_job
from haulbook.jobs.volume import national_volume_job, stored_cube_cut, volume_encoded
from haulbook.plans import (
    fleet,
    overview,
    quality,
    redeliveries,
    saving,
    staged,
    studies,
    trips,
    volume,
)

Query = Callable[..., DataFrame]

JOBS = (
    distribution_report_job,
    national_volume_job,
    freight_saving_job,
    volume_encoded,
    report_json_document,
    record_set_export,
    latest_month_series,
    stored_period_report,
    stored_cube_cut,
    volume_data_export,
    saving_data_export,
    dq_source_rows,
    report_reconciliation,
)
PLAN_MODULES = (
    staged,
    trips,
    redeliveries,
    fleet,
    overview,
    saving,
    volume,
    quality,
    studies,
)


def _defined_in(module: ModuleType) -> list[Query]:
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES: dict[str, Query] = {
    query.__name__: query
    for group in (JOBS, *map(_defined_in, PLAN_MODULES))
    for query in group
}
