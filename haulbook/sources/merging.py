"""Crash-safe, replay-safe upserts into partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.operators.execution import materialize_with_metrics
from haulbook.operators.rollup import merge_measures
from haulbook.sources.files import Journal
from haulbook.sources.store import empty_table, replace_partitions, write_table

# Takes the existing rows of the affected partitions and the changes, and returns the full new
# contents of those partitions.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def make_additive_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums existing and incoming measures by key."""
    return lambda existing, changes: merge_measures(keys, existing, changes)


class UpsertTable:
    """A single-writer, copy-on-write table that rewrites only the partitions an upsert affects.

    Each partition has two directories, called slots. A merge writes to the inactive slots and then
    commits by marking them active in a journal. Nothing is visible before the commit, and
    concurrent readers are unaffected. The partition column must have a bounded number of path-safe
    values, such as months or hash buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._journal = Journal(spark, f"{path}/_merges")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all) without listing the others."""
        slot_paths = [
            f"{self.path}/{self.partition}={value}/slot={slot}"
            for value, slot in self._last_merge()["slots"].items()
            if partitions is None or value in partitions
        ]
        if not slot_paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*slot_paths).select(*self.schema.names)

    def merge(
        self, changes: DataFrame, combine: MergeFunction, batch: int | None = None
    ) -> None:
        """Upsert ``changes``. Streaming callers pass the ``batch`` ID so a replay is skipped."""
        # Evaluated even for a replay: a stateful stream commits its state as the batch is read.
        partition = F.col(self.partition).cast("string")
        changes, change_metrics = materialize_with_metrics(
            changes, partitions=F.collect_set(partition)
        )
        affected_partitions = change_metrics["partitions"]
        last_commit = self._last_merge()
        if not affected_partitions or (
            batch is not None and batch == last_commit["batch"]
        ):
            return
        slot_1_partitions = [
            value
            for value in affected_partitions
            if last_commit["slots"].get(value) == 0
        ]
        merged = combine(self.read(affected_partitions), changes).to(self.schema)
        with_slot = merged.withColumn(
            "slot", partition.isin(slot_1_partitions).cast("int")
        )
        _, write_metrics = materialize_with_metrics(
            with_slot, self._write, filled=F.collect_set(partition)
        )
        slots = {
            value: slot
            for value, slot in last_commit["slots"].items()
            if value not in affected_partitions
        }
        slots |= {
            value: int(value in slot_1_partitions) for value in write_metrics["filled"]
        }
        self._journal.append({"batch": batch, "slots": slots})

    def last_batch(self) -> int | None:
        """Return the batch ID of the last committed merge. Empty merges are not committed."""
        return self._last_merge()["batch"]

    def _write(self, df: DataFrame) -> DataFrame:
        replace_partitions(df, self.path, [self.partition, "slot"])
        return df

    def _last_merge(self) -> dict:
        return self._journal.last() or {"batch": None, "slots": {}}


class MergeOnReadTable:
    """A large table that stores changes as deltas, so write cost depends only on the change size.

    Readers merge the pending deltas with the base table. Once ``fold_after`` deltas accumulate,
    they are compacted into the base table and their directories are reused in rotation.
    """

    def __init__(
        self, base_table: UpsertTable, combine: MergeFunction, fold_after: int = 64
    ) -> None:
        self.merged = base_table
        self.combine = combine
        self.fold_after = fold_after
        self._journal = Journal(base_table.spark, f"{base_table.path}-changes/_journal")

    def versions(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the union of base rows and pending deltas, unmerged. This needs no shuffle."""
        return self.merged.read(partitions).union(self._waiting(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all), with pending deltas applied."""
        current = self.combine(self.merged.read(partitions), self._waiting(partitions))
        return current.to(self.merged.schema)

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Write ``changes`` as a delta. Streaming callers pass the ``batch`` ID to skip a replay."""
        state = self._state()
        if batch is not None and batch == state["batch"]:
            return
        if len(state["waiting"]) >= self.fold_after:
            self.merged.merge(self._waiting(), self.combine, state["number"])
            state = self._state()
        # Alternate between two sets of directories so active readers survive the next compaction.
        slot = state["side"] if state["waiting"] else 1 - state["side"]
        delta_dir = f"{slot}-{len(state['waiting'])}"
        sorted_changes = changes.to(self.merged.schema).sortWithinPartitions(
            self.merged.partition
        )
        write_delta = partial(
            write_table, path=f"{self.merged.path}-changes/{delta_dir}"
        )
        if materialize_with_metrics(sorted_changes, write_delta, rows="count(*)")[1][
            "rows"
        ]:
            pending_dirs = [*state["waiting"], delta_dir]
            sequence_number = state["number"] + 1
            self._journal.append(
                {
                    "batch": batch,
                    "number": sequence_number,
                    "side": slot,
                    "waiting": pending_dirs,
                }
            )

    def _state(self) -> dict:
        state = self._journal.last() or {
            "batch": None,
            "number": 0,
            "side": 1,
            "waiting": [],
        }
        return (
            state | {"waiting": []}
            if self.merged.last_batch() == state["number"]
            else state
        )

    def _waiting(self, partitions: Collection[str] | None = None) -> DataFrame:
        delta_paths = [
            f"{self.merged.path}-changes/{name}" for name in self._state()["waiting"]
        ]
        deltas = self.merged.spark.read.schema(self.merged.schema).parquet(*delta_paths)
        if partitions is None:
            return deltas
        return deltas.filter(
            F.col(self.merged.partition).cast("string").isin(*partitions)
        )
