"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of word shingles at fixed offsets. A document span matches
a window if it contains enough of them. With the shingles sorted by ascending frequency, any match
must include one of the first few, so only that prefix is joined. Length and position filters prune
the candidates, and the rest are verified shingle by shingle.

The corpus is scanned once. Only shingles that occur in the benchmark are materialized and shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize_as_table, materialize_with_metrics
from haulbook.operators.rows import aliased, project, with_computed_once

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of shingle hashes to broadcast. Larger benchmarks use a shuffle join.
BROADCAST_SHINGLES = 2_000_000

# The key includes a hash of the text because ids may be null or duplicated.
_DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching benchmark passages and flagging contaminated documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches when at least a ``containment`` fraction of its shingles (``shingle_words`` words each)
    appear in a document at the same relative offsets; 1 requires an exact word match. A document is
    contaminated if matches cover at least ``contaminated_share`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    contaminated_share: float = 0.05

    def __post_init__(self) -> None:
        if (
            not 0 < self.containment <= 1
            or not 1 <= self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "containment must lie in (0, 1], and shingles must fit in a window"
            )


def words(text: Column | str) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.char_length(text)
    ascii_lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(
        F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered), F.lit(WORD_PATTERN), 0
    )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's word count, matched word count, matched items and contamination flag.

    ``benchmark`` must have ``item_id`` and ``text``. The result has ``doc_id``, ``version`` (a hash
    of the text), ``n_words``, ``n_hit``, ``items`` (sorted as strings) and ``contaminated``.

    Null or empty text has no words and produces no windows. Items with a null id count towards
    ``n_hit`` but are omitted from ``items``. Documents are deduplicated by id and text, including
    those with a null id. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, config),
        materialize_as_table,
        widths="collect_set(width)",
        least_needed="nvl(min(needed), 1)",
        n_shingles="nvl(sum(IF(item_start = 0, size(shingles), 1)), 0)",
    )
    benchmark_hashes = project(
        windows, token="explode(transform(shingles, s -> xxhash64(s)))"
    ).distinct()
    if metrics["n_shingles"] <= BROADCAST_SHINGLES:
        benchmark_hashes = F.broadcast(benchmark_hashes)
    scanned = materialize_as_table(
        _find_matching_shingles(
            documents, benchmark_hashes, sorted(metrics["widths"]) or [1]
        )
    )

    matches = scanned.filter("shingle IS NOT NULL")
    prefixes = materialize_as_table(_select_prefix_shingles(windows, matches))
    occurrences = _find_window_occurrences(
        _add_match_context(matches, metrics["least_needed"], config), prefixes
    )
    item_matches = occurrences.join(windows.select("window", "item"), "window")
    doc_rows = scanned.filter("position = 0").select(*_DOCUMENT_KEY, "n_words")
    doc_rows = doc_rows.unionByName(
        item_matches.drop("window"), allowMissingColumns=True
    )
    aggregated = doc_rows.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        *aliased(spans="collect_set(span)", items="sort_array(collect_set(item))")
    )
    hit_positions = "array_distinct(flatten(transform(spans, span -> sequence(span.first, span.last))))"
    doc_stats = project(
        aggregated,
        *_DOCUMENT_KEY,
        "n_words",
        "items",
        n_hit=f"bigint(size({hit_positions}))",
    )
    is_contaminated = f"n_hit > 0 AND n_hit >= {_decimal_literal(config.contaminated_share)} * n_words"
    return doc_stats.withColumn("contaminated", F.expr(is_contaminated))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows and their columns unchanged."""
    doc_stats = contamination(documents, benchmark, config)
    contaminated_keys = materialize_as_table(
        doc_stats.filter("contaminated").select(*_DOCUMENT_KEY)
    )
    same_id = documents["doc_id"].eqNullSafe(contaminated_keys["doc_id"])
    same_text = F.xxhash64(documents["text"]) == contaminated_keys["version"]
    return documents.join(contaminated_keys, same_id & same_text, "left_anti")


def _decimal_literal(share: float) -> str:
    return f"CAST('{share}' AS DECIMAL(10, 9))"


def _build_benchmark_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Build each item's sliding windows, with their ordered shingles and the count ``needed`` to match."""
    items = project(benchmark, item="string(item_id)", words=words("text")).filter(
        "size(words) > 0"
    )
    starts_expr = f"sequence(1, greatest(1, size(words) - {config.window_words} + 1))"
    windows_expr = (
        f"transform({starts_expr}, start -> slice(words, start, {config.window_words}))"
    )
    windows = project(
        items.selectExpr("item", f"posexplode({windows_expr}) AS (item_start, run)"),
        *("item", "item_start", "run"),
        length="size(run)",
        width=f"least(size(run), {config.shingle_words})",
    )
    shingle_expr = "array_join(slice(run, start, width), ' ')"
    return project(
        windows,
        *("item", "item_start", "length", "width"),
        window="array_join(run, ' ')",
        shingles=f"transform(sequence(1, length - width + 1), start -> {shingle_expr})",
        needed=f"int(ceil({_decimal_literal(config.containment)} * (length - width + 1)))",
    )


def _find_matching_shingles(
    documents: DataFrame, benchmark_hashes: DataFrame, widths: list[int]
) -> DataFrame:
    """Return document shingles found in the benchmark, always keeping each document's position 0."""
    tokenized = with_computed_once(
        documents.select("doc_id", "text"),
        version=F.xxhash64("text"),
        words=words("text"),
    )
    exploded = tokenized.selectExpr(
        *_DOCUMENT_KEY, "words", "posexplode_outer(words) AS (position, word)"
    )

    def build_shingle_expr(width: int) -> str:
        next_words = (f"get(words, position + {n})" for n in range(1, width))
        return " || ' ' || ".join(["word", *next_words])

    shingles_expr = (
        f"stack({len(widths)}, {', '.join(map(build_shingle_expr, widths))})"
    )
    doc_shingles = project(
        exploded,
        *_DOCUMENT_KEY,
        n_words="bigint(size(words))",
        position="position",
        shingle=shingles_expr,
    )
    joined = doc_shingles.join(
        benchmark_hashes, F.xxhash64("shingle") == F.col("token"), "left"
    )
    return project(
        joined.filter("token IS NOT NULL OR nvl(position, 0) = 0"),
        *_DOCUMENT_KEY,
        "n_words",
        position="nvl(position, 0)",
        shingle="IF(token IS NULL, NULL, shingle)",
    )


def _select_prefix_shingles(windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each distinct window's prefix: enough of its rarest shingles in the corpus to find any match."""
    frequencies = materialize_as_table(matches.groupBy("shingle").count())
    distinct_windows = windows.select(
        "window", "shingles", "length", "needed"
    ).distinct()
    exploded = distinct_windows.selectExpr(
        "*", "posexplode(shingles) AS (offset, shingle)"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = exploded.join(frequencies, "shingle", "left")
    ranked = ranked.withColumn("rank", F.row_number().over(by_frequency))
    return ranked.filter("rank <= size(shingles) - needed + 1 AND count > 0").drop(
        "rank", "count"
    )


def _add_match_context(
    matches: DataFrame, least_needed: int, config: ContaminationConfig
) -> DataFrame:
    """Attach neighbouring matches as ``context``, dropping rows with too few to match any window."""
    max_offset = config.window_words - config.shingle_words
    window_spec = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    with_counts = matches.distinct().withColumn(
        "neighbours", F.count("*").over(window_spec)
    )
    context = F.collect_list(F.struct("position", "shingle")).over(window_spec)
    return with_counts.filter(f"neighbours >= {least_needed}").withColumn(
        "context", context
    )


def _find_window_occurrences(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``window`` matched in a document, with the ``span`` of words it covers."""
    candidates = matches.join(prefixes, "shingle").withColumn(
        "start", F.expr("position - offset")
    )
    length_filter = "size(context) >= needed"
    position_filter = "start >= 0 AND start + length <= n_words"
    is_shingle_match = "get(shingles, near.position - start) = near.shingle"
    containment_filter = f"size(filter(context, near -> {is_shingle_match})) >= needed"
    return project(
        candidates.filter(
            f"{length_filter} AND {position_filter} AND {containment_filter}"
        ),
        *(*_DOCUMENT_KEY, "n_words", "window"),
        span="named_struct('first', start, 'last', start + length - 1)",
    )
