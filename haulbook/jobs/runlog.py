"""Read and write a job's output tables, and record each run in a run log."""

from __future__ import annotations

import logging
import time
import traceback
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import published
from haulbook.functions.periods import month_key
from haulbook.operators.execution import (
    materialize_with_metrics,
    new_scratch_path,
    run_concurrently,
)
from haulbook.sources.files import Journal
from haulbook.sources.headers import SourceError
from haulbook.sources.store import rebalance_for_write, read_stored, write_table

log = logging.getLogger(__name__)

RUN_LOG = "run_log"

# The month partition column. All-time rows go in the 'all' partition.
MONTH = "month"


class JobRun(logging.Handler):
    """A single job run that writes output tables and captures the package's logged warnings."""

    def __init__(self, spark: SparkSession, job: str, output: str | None) -> None:
        super().__init__(logging.WARNING)
        self.spark = spark
        self.job = job
        self.output = str(output or new_scratch_path(spark, job))
        self.row_counts: dict[str, int] = {}
        self.schemas: dict[str, str] = {}
        self.figures: dict[str, object] = {}
        self.warnings: list[str] = []
        self.inputs_accepted = False

    def emit(self, record: logging.LogRecord) -> None:
        """Capture a warning for the run log."""
        self.warnings.append(record.getMessage())

    def begin(self) -> None:
        """Mark input validation as complete. A run that fails before this writes nothing."""
        self.inputs_accepted = True
        open_run_journal(self.spark, self.output, self.job).append(
            {"status": "running"}
        )

    def note(self, **figures: object) -> None:
        """Log and record metrics for auditing the run."""
        log.info("%s: %s", self.job, ", ".join(f"{k} {v}" for k, v in figures.items()))
        self.figures.update(figures)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table in the output folder and return it as stored."""
        writer = partial(
            write_table, path=f"{self.output}/{name}", partition_by=partition_by
        )
        stored, metrics = materialize_with_metrics(
            published(df), writer, rows="count(*)"
        )
        self.row_counts[name] = metrics["rows"]
        self.schemas[name] = ", ".join(map(" ".join, stored.dtypes))
        log.info("%s: wrote %d rows to %s", self.job, self.row_counts[name], name)
        return stored.drop(MONTH)

    def write_by_month(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but partition by month if there is a ``period`` or ``day`` column."""
        month = _get_month_column(df)
        if month is None:
            return self.write(name, df)
        return self.write(
            name, rebalance_for_write(df.withColumn(MONTH, month), MONTH), [MONTH]
        )

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]], by_month: bool = False
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return (self.write_by_month if by_month else self.write)(
                name, builders[name]()
            )

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )


def _get_month_column(df: DataFrame) -> Column | None:
    if "period" in df.columns:
        return F.substring("period", 1, 7)
    return month_key() if "day" in df.columns else None


def get_generation_time() -> str:
    """Return the current time formatted for the report pages."""
    return f"{datetime.now():%d/%m/%Y %H:%M}"


def open_run_journal(spark: SparkSession, output: str, job: str) -> Journal:
    """Open a job's run log. The job's tables are consistent if the last status is 'succeeded'."""
    return Journal(spark, f"{output}/{RUN_LOG}/{job}")


def read_completed_tables(
    spark: SparkSession,
    output: str,
    job: str,
    names: Collection[str],
    month_filter: Column | None = None,
) -> dict[str, DataFrame]:
    """Read a job's tables, raising ``SourceError`` unless its latest run succeeded and wrote them.

    ``month_filter`` is a predicate on the ``MONTH`` column, used for partition pruning.
    """
    last_run = open_run_journal(spark, output, job).last() or {"status": None}
    schemas = last_run["schemas"] if last_run["status"] == "succeeded" else {}
    missing = ", ".join(name for name in names if name not in schemas)
    if missing:
        raise SourceError(
            f"{output} lacks the tables {missing}: no finished run of {job} has them"
        )

    def read_table(name: str) -> DataFrame:
        df = read_stored(spark, f"{output}/{name}", schemas[name])
        if month_filter is not None and MONTH in df.columns:
            df = df.filter(month_filter)
        return df.drop(MONTH)

    return run_concurrently(spark, {name: partial(read_table, name) for name in names})


@contextmanager
def logged_run(spark: SparkSession, job: str, output: str | None) -> Iterator[JobRun]:
    """Yield a ``JobRun``, then record its duration, row counts, warnings and any error."""
    run = JobRun(spark, job, output)
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    error = None
    package_logger = logging.getLogger("haulbook")
    package_logger.addHandler(run)
    try:
        yield run
    except BaseException:
        error = traceback.format_exc()
        raise
    finally:
        package_logger.removeHandler(run)
        if run.inputs_accepted:
            open_run_journal(spark, run.output, job).append(
                {
                    "status": "failed" if error else "succeeded",
                    "started_at": started_at.isoformat(timespec="seconds"),
                    "seconds": round(time.monotonic() - timer_start, 1),
                    "row_counts": dict(sorted(run.row_counts.items())),
                    "schemas": dict(sorted(run.schemas.items())),
                    "figures": run.figures,
                    "warnings": run.warnings,
                    "error": error,
                }
            )
