"""The national volume cube, updated incrementally from the invoice stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.exact import published
from haulbook.functions.periods import month_key
from haulbook.reports.cube import CELL_KEY, cube_cells, round_to_grams_and_cents
from haulbook.sources.merging import MergeOnReadTable, UpsertTable, make_additive_merge
from haulbook.sources.rules import Rules
from haulbook.staging.volume import volume
from haulbook.streaming.runner import start_stream

CELL_SCHEMA = (
    "day date, company string, carrier_key string, carrier_name string, customer_key string, "
    "customer_name string, uf string, city string, invoices bigint, weight decimal(28, 6), "
    "goods_value decimal(28, 6), month_key string"
)


class VolumeCube:
    """Exact sums per cube cell, partitioned by month.

    The cube is nearly as large as the export, so the stored table is the only state. Each batch is
    aggregated into cells, which are written as deltas and merged on read.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.store = store
        base_table = UpsertTable(
            spark, f"{store}/cells", CELL_SCHEMA, partition="month_key"
        )
        self.table = MergeOnReadTable(
            base_table, make_additive_merge([*CELL_KEY, "month_key"])
        )

    def read(self) -> DataFrame:
        """Read the cube as of the last completed batch."""
        return published(round_to_grams_and_cents(self.table.read().drop("month_key")))

    def start(
        self, invoices: DataFrame, rules: Rules, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the invoice stream."""
        return start_stream(volume(invoices, rules), self._add, self.store, every)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            cube_cells(batch_df).withColumn("month_key", month_key()), batch_id
        )
