"""Rule lists that configure the jobs: monitored carriers, internal customers, towns and regions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from haulbook.functions import cells
from haulbook.sources import files
from haulbook.sources.headers import Field, Layout, SourceError
from haulbook.sources.sheets import read_sheets

RULE_LISTS = Layout(
    "rule_lists", (Field("list_name"), Field("entry"), Field("mapped_to"))
)


@dataclass(frozen=True)
class Rules:
    """Rule lists held as Python values, so they are applied as scan filters instead of joins."""

    carriers_a: Sequence[int] = ()
    carriers_b: Sequence[int] = ()
    internal_customers: Sequence[str] = ()
    internal_prefixes: Sequence[str] = ()
    capital_towns: Sequence[str] = ()
    coast_towns: Sequence[str] = ()
    metro_towns: Sequence[str] = ()
    carrier_renames: Mapping[str, str] = field(default_factory=dict)
    town_names: Mapping[str, str] = field(default_factory=dict)
    postal_zones: Mapping[str, str] = field(default_factory=dict)
    state_regions: Mapping[str, str] = field(default_factory=dict)

    @property
    def monitored_carriers(self) -> list[int]:
        """The carrier codes that either operator monitors."""
        return sorted({*self.carriers_a, *self.carriers_b})


def read_rules(spark: SparkSession, input_dir: str) -> Rules:
    """Load ``rule_lists.parquet``, or else ``rule_lists.csv``, from an input folder."""
    base_path = f"{input_dir}/rule_lists"
    if files.exists(spark, f"{base_path}.parquet"):
        df = spark.read.schema(RULE_LISTS.schema).parquet(f"{base_path}.parquet")
    elif files.exists(spark, f"{base_path}.csv"):
        df = read_sheets(spark, f"{base_path}.csv", RULE_LISTS)
    else:
        raise SourceError(f"rule_lists: missing input {base_path}.parquet (or .csv)")
    # Safe to collect: the lists are manually maintained config and do not grow with the data.
    rows = df.withColumn("code", cells.code("entry")).collect()
    if any(row.list_name is None or row.entry is None for row in rows):
        raise SourceError("rule_lists: every row needs the columns list_name and entry")

    rows_by_list = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.entry):
        rows_by_list[row.list_name].append(row)

    def get_codes(list_name: str) -> list[int]:
        return sorted(
            {row.code for row in rows_by_list[list_name] if row.code is not None}
        )

    def get_entries(list_name: str) -> list[str]:
        return [row.entry for row in rows_by_list[list_name]]

    def get_mapping(list_name: str) -> dict[str, str]:
        return {
            row.entry: row.mapped_to
            for row in rows_by_list[list_name]
            if row.mapped_to is not None
        }

    return Rules(
        carriers_a=get_codes("carrier_a"),
        carriers_b=get_codes("carrier_b"),
        internal_customers=get_entries("internal_customer"),
        internal_prefixes=get_entries("internal_prefix"),
        capital_towns=get_entries("capital_town"),
        coast_towns=get_entries("coast_town"),
        metro_towns=get_entries("metro_town"),
        carrier_renames=get_mapping("carrier_rename"),
        town_names=get_mapping("town_display"),
        postal_zones=get_mapping("postal_zone"),
        state_regions=get_mapping("state_region"),
    )
