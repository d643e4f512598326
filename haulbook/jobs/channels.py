"""A persistent customer-to-channel lookup, upserted from registry loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize_as_table
from haulbook.operators.joins import prefilter_by_key
from haulbook.operators.rows import aliased, project
from haulbook.sources.merging import MergeOnReadTable, UpsertTable
from haulbook.staging.customers import first_registrations

LOOKUP_SCHEMA = "customer bigint, row_no bigint, channel string, first_load int, winning_load int, bucket int"


class ChannelLookup:
    """Lookup table of each customer's earliest registry row, regardless of arrival order.

    A load writes only rows that add a customer or precede the stored row. Customers are
    partitioned into hash buckets, and a store must always be opened with the same bucket count.
    """

    def __init__(self, spark: SparkSession, store: str, buckets: int = 16) -> None:
        base_table = UpsertTable(
            spark, f"{store}/channels", LOOKUP_SCHEMA, partition="bucket"
        )
        self.table = MergeOnReadTable(base_table, _merge_keep_earliest)
        self.buckets = buckets

    def merge(self, registry: DataFrame, load_no: int) -> None:
        """Idempotently upsert a load of registry rows. Each new load needs a higher ``load_no``."""
        incoming = materialize_as_table(first_registrations(registry))
        existing = prefilter_by_key(
            self.table.versions(), "customer", incoming, "customer"
        )
        is_same_customer = incoming["customer"] == existing["customer"]
        is_redundant = is_same_customer & (incoming["row_no"] >= existing["row_no"])
        changes = incoming.join(existing, is_redundant, "left_anti").withColumns(
            {
                "first_load": F.lit(load_no),
                "winning_load": F.lit(load_no),
                "bucket": F.pmod(F.hash("customer"), self.buckets),
            }
        )
        self.table.merge(changes)

    def outcomes(self, load_no: int) -> DataFrame:
        """Return the lookup with each row marked inserted, updated or kept by the latest load."""
        outcome = (
            F.when(F.col("first_load") == load_no, "inserted")
            .when(F.col("winning_load") == load_no, "updated")
            .otherwise("kept")
        )
        return project(
            self.table.read(), "customer", "row_no", "channel", outcome=outcome
        )


def _merge_keep_earliest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    by_customer = stored.unionByName(changes).groupBy("bucket", "customer")
    earliest = by_customer.agg(
        *aliased(
            first_load="min(first_load)",
            winner="min(struct(row_no, winning_load, channel))",
        )
    )
    return earliest.select("bucket", "customer", "first_load", "winner.*")
