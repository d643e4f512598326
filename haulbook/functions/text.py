"""String lookups, display name formatting and collation."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.cells import SPACE_PATTERN

# Matches the start of the particles Da, Das, De, Do and Dos between two other words.
_PARTICLE_START = r" D(?=(?:a|as|e|o|os) )"


def map_values(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up ``key`` in a small map embedded in the query plan, falling back to ``default``."""
    lookup_map = F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, string>")
    return F.coalesce(F.try_element_at(lookup_map, key), default)


def title_case_town(town: Column) -> Column:
    """Title-case an already trimmed town name: 'EMBU  DAS ARTES' becomes 'Embu das Artes'."""
    capitalized = F.initcap(F.regexp_replace(town, f"{SPACE_PATTERN}+", " "))
    return F.regexp_replace(capitalized, _PARTICLE_START, " d")


def portuguese_sort_key(column: str) -> Column:
    """Build a Portuguese alphabetical sort key, with the original value in field ``text``."""
    return F.struct(
        F.collate(column, "UNICODE").alias("collated"), F.col(column).alias("text")
    )
