"""Skew-aware joins to lookup tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.execution import coalesce_for_sketch, get_shuffle_partitions
from haulbook.operators.rows import project

# Keys that may account for at least this share of rows are salted across all shuffle partitions.
HOT_KEY_MIN_SHARE = 0.005

Lookup = tuple[DataFrame, Sequence[str]]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Catalyst's size estimate is within the session's broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def prefilter_by_key(
    df: DataFrame, key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Drop rows whose ``key`` matches no ``lookup_key`` in ``lookup``, using a broadcast semi join.

    This is only an optimisation ahead of a join on the same key that drops unmatched rows. If
    ``lookup`` is too large to broadcast, ``df`` is returned unfiltered to avoid an extra shuffle.
    """
    if not fits_broadcast(lookup):
        return df
    return df.join(F.broadcast(project(lookup, **{key: lookup_key})), key, "left_semi")


def join_lookups(
    df: DataFrame, *lookups: Lookup, small_first: bool = False
) -> DataFrame:
    """Left-join lookups that have one row per key, handling join key skew in ``df``.

    Small lookups are broadcast. For the others, one shuffle-free pass finds the hot keys, and only
    those are salted. Adaptive execution splits a skewed join only if neither side is aggregated in
    the same stage; salting gives each side its own shuffle, so it can handle any remaining skew.
    Use ``small_first`` when lookups replace strings with codes, to avoid shuffling the strings.
    """
    small, large = [], []
    for lookup in lookups:
        (small if fits_broadcast(lookup[0]) else large).append(lookup)
    hot_key_predicates = (
        build_hot_key_predicates(df, [keys for _, keys in large]) if large else []
    )
    if small_first:
        df = _join_broadcast_lookups(df, small)
    for (lookup, keys), is_hot in zip(large, hot_key_predicates):
        df = _salted_join(df, lookup, keys, is_hot)
    return df if small_first else _join_broadcast_lookups(df, small)


def _join_broadcast_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for lookup, keys in lookups:
        df = df.join(F.broadcast(lookup), list(keys), "left")
    return df


def build_hot_key_predicates(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column]:
    """Build a predicate per key set that matches every key with ``HOT_KEY_MIN_SHARE`` of the rows.

    At most ``1 / HOT_KEY_MIN_SHARE`` keys match. One scan finds them, without shuffling the keys.
    """
    hash_exprs = [f"xxhash64({', '.join(keys)})" for keys in key_sets]
    hashed = df.selectExpr(*(f"{expr} AS key_{i}" for i, expr in enumerate(hash_exprs)))
    frequent = (
        coalesce_for_sketch(hashed).freqItems(hashed.columns, HOT_KEY_MIN_SHARE).first()
    )
    return [
        F.expr(
            f"{expr} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
        )
        for expr, hot_hashes in zip(hash_exprs, frequent)
    ]


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], is_hot: Column
) -> DataFrame:
    num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salted = df.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *keys), num_salts)
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")
