"""Token statistics computed from an exact histogram of document token lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the tokens retained under any context limit, without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.batches import apply_text_udf
from haulbook.llm.encoding import ENCODING_SLICE_BYTES, encode, resolve_tokenizer_path
from haulbook.operators.execution import materialize_as_table
from haulbook.operators.rows import aliased, project

# Suffix sums are partitioned by length band. Texts are under 2**31 bytes, so there are at most
# 2**15 bands.
LENGTHS_PER_BAND = 1 << 16


def token_count(text: Column | str, tokenizer: str | None = None) -> Column:
    """Count the tokens in the full text, excluding special tokens. Null or empty text gives 0."""
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encode(texts, tokenizer_path)[1]))

    return apply_text_udf(count_tokens, "long", text, size=ENCODING_SLICE_BYTES)


def build_length_histogram(
    documents: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Return one row per distinct token ``length``, with its ``n_docs`` and suffix sums.

    All rows are counted, including duplicates and rows with a null id. Null text has length 0, and
    empty input yields no rows. See ``with_suffix_sums`` for the other columns.
    """
    lengths = documents.select(token_count("text", tokenizer).alias("length"))
    length_counts = lengths.groupBy("length").agg(*aliased(n_docs="count(*)"))
    return with_suffix_sums(materialize_as_table(length_counts))


def with_suffix_sums(length_counts: DataFrame) -> DataFrame:
    """Add suffix sums to a table of ``n_docs`` per distinct ``length``, e.g. from merged corpora.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer.
    ``quantile`` is the fraction of documents of this length or shorter, and ``truncated_tokens`` is
    the token total after truncating all documents to it. Each row covers the context limits from
    ``limit_from`` to ``length``: lowering the limit by one drops ``docs_at_least`` more tokens.
    """
    band_expr = f"length DIV {LENGTHS_PER_BAND}"
    tokens_expr = "length * n_docs"
    banded = project(
        length_counts, "length", "n_docs", n_tokens=tokens_expr, band=band_expr
    )
    band_stats = banded.groupBy("band").agg(
        *aliased(docs="sum(n_docs)", tokens="sum(n_tokens)", longest="max(length)")
    )
    band_stats = project(
        band_stats,
        "band",
        docs_above="sum(docs) OVER (ORDER BY band DESC) - docs",
        tokens_above="sum(tokens) OVER (ORDER BY band DESC) - tokens",
        longest_below="lead(longest, 1, -1) OVER (ORDER BY band DESC)",
        total_docs="sum(docs) OVER ()",
        total_tokens="sum(tokens) OVER ()",
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("length"))
    suffix_sums = banded.join(F.broadcast(band_stats), "band").withColumns(
        {
            "docs_at_least": F.sum("n_docs").over(band_window) + F.col("docs_above"),
            "tokens_at_least": F.sum("n_tokens").over(band_window)
            + F.col("tokens_above"),
            "limit_from": F.coalesce(
                F.lead("length").over(band_window), "longest_below"
            )
            + 1,
        }
    )
    return project(
        suffix_sums,
        *(
            "length",
            "n_docs",
            "n_tokens",
            "docs_at_least",
            "tokens_at_least",
            "limit_from",
        ),
        truncated_tokens="total_tokens - tokens_at_least + length * docs_at_least",
        quantile="(total_docs - docs_at_least + n_docs) / total_docs",
        total_docs="total_docs",
        total_tokens="total_tokens",
    )


def totals(histogram: DataFrame) -> DataFrame:
    """Return one row with the total ``n_docs`` and ``n_tokens``, both 0 for an empty corpus."""
    source_cols = {"n_docs": "docs_at_least", "n_tokens": "tokens_at_least"}
    return histogram.agg(
        *aliased(**{alias: f"nvl(max({col}), 0)" for alias, col in source_cols.items()})
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` that covers each requested ``share`` of the documents."""
    decimal_quantiles = F.array(
        *(F.lit(Decimal(str(quantile))) for quantile in quantiles)
    )
    rank = "greatest(1, ceil(share * total_docs))"
    n_shorter = "total_docs - docs_at_least"
    exploded = histogram.withColumn(
        "share", F.explode(decimal_quantiles.cast("array<decimal(16, 15)>"))
    )
    matched = exploded.filter(
        f"{rank} BETWEEN {n_shorter} + 1 AND {n_shorter} + n_docs"
    )
    return project(matched, share="double(share)", length="length")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the tokens kept, tokens lost and documents truncated at each ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit([*limits]).cast("array<long>"))
    )
    is_longest = "docs_at_least = n_docs"
    matched = exploded.filter(
        f"context_limit >= limit_from AND (context_limit <= length OR {is_longest})"
    )
    tokens_lost = "tokens_at_least - least(context_limit, length) * docs_at_least"
    return project(
        matched,
        "context_limit",
        tokens_kept=f"total_tokens - ({tokens_lost})",
        tokens_lost=tokens_lost,
        docs_cut="docs_at_least - IF(context_limit < length, 0, n_docs)",
    )
