"""Test rounded ratios and thresholds against exact rational arithmetic."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from haulbook.functions.exact import percent, ratio, meets_percent_threshold
from tests.support import create_dataframe

SCHEMA = "part decimal(38, 7), whole decimal(38, 7)"


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize("places", [0, 2, 4])
def test_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(200):
        denominator = Decimal(2 * 10**places * rng.randint(1, 10**9))
        midpoint = denominator * (rng.randint(-999, 999) + Decimal("0.5")) / 10**places
        pairs += [
            (midpoint + step * Decimal("1e-7"), denominator) for step in (-1, 0, 1)
        ]
    pairs.append((Decimal(10**15), Decimal("1e-6")))
    result_df = create_dataframe(spark, pairs, SCHEMA).select(
        "*", ratio("part", "whole", places)
    )
    for numerator, denominator, value in result_df.collect():
        assert value == round_half_away_from_zero(
            Fraction(numerator) / Fraction(denominator), places
        )


def test_non_positive_denominator_returns_zero_or_null(spark):
    df = create_dataframe(
        spark, [(Decimal(5), Decimal(0)), (Decimal(5), Decimal(-2))], SCHEMA
    )
    result_df = df.select(
        ratio("part", "whole"),
        percent("part", "whole", 2),
        percent("part", "whole", or_null=True),
    )
    assert [tuple(row) for row in result_df.collect()] == [(0, 0, None)] * 2


def test_threshold_is_exact_to_seven_decimal_places(spark):
    pairs = [
        (Decimal(numerator), Decimal(10**10))
        for numerator in ("8400000000", "8399999999.9999999")
    ]
    result_df = create_dataframe(spark, pairs, SCHEMA).select(
        "part", meets_percent_threshold("part", "whole", 84)
    )
    assert [row[1] for row in sorted(result_df.collect())] == [False, True]
