"""The volume cube by day, company, carrier and location, and its dictionary encoding."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize_as_table
from haulbook.operators.joins import join_lookups
from haulbook.operators.ranking import number_rows, number_within
from haulbook.operators.rollup import sum_by_keys
from haulbook.operators.rows import project
from haulbook.reports.volume import VOLUME_SUM_COLUMNS
from haulbook.sources.rules import Rules
from haulbook.staging.volume import region

CARRIER_COLUMNS = ("carrier_key", "carrier_name")
LOCATION_COLUMNS = ("customer_key", "customer_name", "uf", "city")
CELL_KEY = ("day", "company", *CARRIER_COLUMNS, *LOCATION_COLUMNS)

# Map each dimension to its code column in the encoded cube.
FACT_CODES = {"day": "day_code", "company": "company_code"}
LOCATION_CODES = {
    "customer_key": "customer_code",
    "customer_name": "name_code",
    "uf": "uf_code",
    "city": "city_code",
    "region": "region_code",
}


class Dimensions(NamedTuple):
    """The dimension tables built by ``carriers``, ``locations`` and ``dictionaries``.

    Each dictionary is a separate table so that small ones are broadcast regardless of data volume.
    """

    carriers: DataFrame
    locations: DataFrame
    dictionaries: Mapping[str, DataFrame]

    def codes(self, dimension: str, code_column: str) -> DataFrame:
        """Return a lookup table between the ``dimension`` column and its code column."""
        value_expr = "try_cast(entry AS DATE)" if dimension == "day" else "entry"
        return project(
            self.dictionaries[dimension],
            **{dimension: value_expr, code_column: "entry_code"},
        )


def cube_cells(volume: DataFrame) -> DataFrame:
    """Compute exact sums per cube cell. The dimension builders accept either cells or volume rows."""
    return sum_by_keys(volume, CELL_KEY, VOLUME_SUM_COLUMNS)


def round_to_grams_and_cents(cells: DataFrame) -> DataFrame:
    """Round fully aggregated cells to the cube's output precision."""
    return cells.withColumns(
        {"weight": F.round("weight", 3), "goods_value": F.round("goods_value", 2)}
    )


def cast_to_decimals(cells: DataFrame) -> DataFrame:
    """Cast published weights and goods values back to decimals so that their sums are exact."""
    decimal_types = {"weight": "decimal(28, 3)", "goods_value": "decimal(28, 2)"}
    return cells.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in decimal_types.items()}
    )


def locations(volume: DataFrame, rules: Rules) -> DataFrame:
    """Return each distinct customer and location spelling, with region and a dense id in name order."""
    distinct_locations = volume.select(*LOCATION_COLUMNS).distinct()
    numbered = number_rows(
        distinct_locations,
        ["customer_name", "city", "customer_key", "uf"],
        "location_id",
    )
    return project(numbered, "location_id", *LOCATION_COLUMNS, region=region(rules))


def carriers(volume: DataFrame) -> DataFrame:
    """Assign a dense id per carrier code and name. Labels include the code when branches share a name."""
    distinct_carriers = volume.select(*CARRIER_COLUMNS).distinct()
    numbered = number_rows(
        distinct_carriers, ["carrier_name", "carrier_key"], "carrier_id"
    )
    duplicate_names = numbered.groupBy("carrier_name").count().filter("count > 1")
    return project(
        join_lookups(numbered, (duplicate_names, ["carrier_name"])),
        "carrier_id",
        *CARRIER_COLUMNS,
        carrier_label="IF(count IS NULL, carrier_name, carrier_name || ' (' || carrier_key || ')')",
    )


def dictionaries(volume: DataFrame, rules: Rules) -> DataFrame:
    """Assign zero-based codes to the sorted distinct values of each text column in the cube."""
    combinations = (
        volume.groupingSets(
            [list(FACT_CODES), list(LOCATION_COLUMNS)], *FACT_CODES, *LOCATION_COLUMNS
        )
        .count()
        .withColumn("day", F.col("day").cast("string"))
        .withColumn("region", F.when(F.col("uf").isNotNull(), region(rules)))
    )
    entries = combinations.unpivot(
        [], [*FACT_CODES, *LOCATION_CODES], "dimension", "entry"
    )
    return number_within(
        entries.dropna().distinct(), ["dimension"], ["entry"], "entry_code"
    )


def encode(
    cells: DataFrame, dimensions: Dimensions, *passthrough_columns: str
) -> DataFrame:
    """Replace text columns with ids and dictionary codes, preserving ``passthrough_columns``.

    Location attribute codes are looked up once per location rather than once per cell.
    """
    encoded_locations = join_lookups(
        dimensions.locations,
        *(
            (dimensions.codes(name, code_column), [name])
            for name, code_column in LOCATION_CODES.items()
        ),
    )
    encoded = join_lookups(
        round_to_grams_and_cents(cells),
        *(
            (dimensions.codes(name, code_column), [name])
            for name, code_column in FACT_CODES.items()
        ),
        (dimensions.carriers.drop("carrier_label"), CARRIER_COLUMNS),
        (materialize_as_table(encoded_locations.drop("region")), LOCATION_COLUMNS),
        small_first=True,
    )
    code_columns = (
        *FACT_CODES.values(),
        "carrier_id",
        "location_id",
        *LOCATION_CODES.values(),
    )
    return encoded.select(*code_columns, *VOLUME_SUM_COLUMNS, *passthrough_columns)


def decode(
    facts: DataFrame,
    dimensions: Dimensions,
    *passthrough_columns: str,
    places: Collection[str] | None = None,
) -> DataFrame:
    """Reverse ``encode``, adding carrier labels and regions and preserving ``passthrough_columns``.

    If ``places`` is given, only those location columns are decoded and the rest stay encoded. Each
    uses its own dictionary, which avoids a shuffle join of the facts with the large locations table.
    """
    if places is None:
        location_columns = list(LOCATION_CODES)
        lookups = [(dimensions.locations, ["location_id"])]
    else:
        column_pairs = LOCATION_CODES.items()
        location_columns = [
            name if name in places else code_column
            for name, code_column in column_pairs
        ]
        lookups = [
            (dimensions.codes(name, code_column), [code_column])
            for name, code_column in column_pairs
            if name in places
        ]
    decoded = join_lookups(
        facts,
        *(
            (dimensions.codes(name, code_column), [code_column])
            for name, code_column in FACT_CODES.items()
        ),
        (dimensions.carriers, ["carrier_id"]),
        *lookups,
    )
    return decoded.select(
        *FACT_CODES,
        *CARRIER_COLUMNS,
        "carrier_label",
        *location_columns,
        *VOLUME_SUM_COLUMNS,
        *passthrough_columns,
    )
