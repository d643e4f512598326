"""Word-level detection of duplicate passages across the corpus, regardless of line breaks.

A window is a run of words of the minimum passage length. Its fingerprint is its minimum n-gram
hash, so identical windows have identical fingerprints. Consecutive windows that share a fingerprint
form a span, and only spans with a repeated fingerprint are candidates. A span that matches an
earlier one is a duplicate in full. Spans that differ, such as those at passage boundaries, are
compared window by window, so every duplicate window is found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    records,
    segment_sums,
)
from haulbook.llm.batches import distribute_library, iter_batch_slices, whole_text
from haulbook.llm.words import split_cased_words
from haulbook.operators.execution import materialize_as_table
from haulbook.operators.rows import aliased, project

# The key includes a hash of the text because ids may be null or duplicated.
DOCUMENT_KEY = ["turn", "version"]

_CONTENT_KEY = ["fingerprint", "hash"]
_POSITION_EXPR = "struct(turn, version, start, size)"
_SPAN_SCHEMA = (
    "turn long, version long, start int, size int, fingerprint long, hash long"
)
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BITS_MASK = np.uint64(2**32 - 1)
_SLICE_BYTES = 1 << 19
_WORD_PATTERN = re.compile(rb"\S+\s*")


def find_repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return ``passages`` per ``DOCUMENT_KEY`` where ``text`` repeats a ``length``-word window.

    A passage consists of ``size`` consecutive duplicate windows, beginning at word ``start``.
    """
    spans = _materialize_spans(texts, partial(_extract_spans, length=length))
    seeds = materialize_as_table(_filter_shared_fingerprints(spans))
    first_spans = materialize_as_table(_find_first_occurrences(seeds))
    partial_matches = _collect_passages_by_document(
        _filter_shared_fingerprints(first_spans).select("earliest.*")
    )
    windows = _materialize_spans(
        texts.join(prepare_shuffle_hash_lookup(partial_matches), DOCUMENT_KEY),
        partial(_extract_windows, length=length),
    )
    first_windows = materialize_as_table(
        _find_first_occurrences(windows).filter("copies > 1")
    )
    return _collect_passages_by_document(
        _find_later_occurrences(seeds, first_spans).unionByName(
            _find_later_occurrences(windows, first_windows)
        )
    )


def remove_passages(text: Column, passages: Column, length: int) -> Column:
    """Remove passages, returning the cleaned ``text`` as bytes and the ``emptied`` line numbers.

    All line feeds are preserved. Both fields are null when ``passages`` is null.
    """

    def clean_batch(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
        cleaned_texts = [None] * len(texts)
        emptied_lines = [None] * len(texts)
        for row in np.flatnonzero(texts.is_valid()):
            starts, sizes = (
                field.to_pylist() for field in passage_lists[row].values.flatten()
            )
            spans = [(start, size + length - 1) for start, size in zip(starts, sizes)]
            cleaned_texts[row], emptied_lines[row] = _remove_word_spans(
                texts[row].as_py(), spans
            )
        return records(
            text=pa.array(cleaned_texts, pa.binary()),
            emptied=pa.array(emptied_lines, pa.list_(pa.int32())),
        )

    affected_text = F.when(passages.isNotNull(), text.cast("binary"))
    return F.arrow_udf(clean_batch, "struct<text binary, emptied array<int>>")(
        affected_text, passages
    )


def prepare_shuffle_hash_lookup(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a shuffle hash join hint.

    The lookup grows with the corpus, so it is never broadcast. A hash join avoids sorting the
    large side, and materializing the lookup lets AQE split skewed keys.
    """
    return materialize_as_table(df).hint("shuffle_hash")


def _filter_shared_fingerprints(spans: DataFrame) -> DataFrame:
    shared_fingerprints = (
        spans.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return spans.join(
        prepare_shuffle_hash_lookup(shared_fingerprints), "fingerprint", "left_semi"
    )


def _find_first_occurrences(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_CONTENT_KEY).agg(
        *aliased(earliest=f"min({_POSITION_EXPR})", copies="count(*)")
    )


def _find_later_occurrences(
    spans: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    repeated = first_occurrences.filter("copies > 1").hint("shuffle_hash")
    return spans.join(repeated, _CONTENT_KEY).filter(f"{_POSITION_EXPR} > earliest")


def _collect_passages_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOCUMENT_KEY).agg(
        *aliased(passages="collect_set(struct(start, size))")
    )


def _materialize_spans(
    texts: DataFrame, extract_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices([batch["text"]], _SLICE_BYTES):
                yield extract_fn(batch[row_slice])

    distribute_library(texts.sparkSession)
    full_texts = texts.withColumn("text", whole_text("text"))
    return materialize_as_table(full_texts.mapInArrow(process_batches, _SPAN_SCHEMA))


def _extract_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract all spans from the texts, hashing each as the sum of its window hashes."""
    words = split_cased_words(batch["text"])
    ngram_size = max(1, 2 * length // 5)
    ngram_hashes, window_hashes = _iter_rolling_hashes(
        words.hashes(), ngram_size, length
    )
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - length + 1, 0))
    fingerprint_indices = _sliding_argmin(ngram_hashes, length - ngram_size + 1).take(
        starts
    )
    span_offsets = np.flatnonzero(np.diff(fingerprint_indices, prepend=-1))
    sizes = np.diff(span_offsets, append=len(starts))
    span_hashes = segment_sums(window_hashes.take(starts), sizes_to_offsets(sizes))
    return _build_record_batch(
        batch,
        words.bounds,
        starts[span_offsets],
        sizes,
        ngram_hashes[fingerprint_indices[span_offsets]],
        span_hashes,
    )


def _extract_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Expand ``passages`` into individual windows, each fingerprinted by its first word's hash."""
    words = split_cased_words(batch["text"])
    passages = batch["passages"]
    passage_starts, sizes = (field.to_numpy() for field in passages.flatten().flatten())
    offsets = np.repeat(words.bounds[:-1], passages.value_lengths().to_numpy())
    starts = concat_ranges(offsets + passage_starts, sizes)
    word_hashes = words.hashes()
    (window_hashes,) = _iter_rolling_hashes(word_hashes, length)
    return _build_record_batch(
        batch,
        words.bounds,
        starts,
        np.ones_like(starts),
        word_hashes[starts],
        window_hashes[starts],
    )


def _build_record_batch(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    fingerprints: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
        | {
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        | {"fingerprint": fingerprints.view(np.int64), "hash": hashes.view(np.int64)}
    )


def _iter_rolling_hashes(hashes: np.ndarray, *lengths: int) -> Iterator[np.ndarray]:
    """Yield an array of polynomial rolling hashes for each window length."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base))
        for base in (GOLDEN_RATIO_64, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    for length in lengths:
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        yield mix64(window_sums * inverse_powers[: len(window_sums)])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing high bits only."""
    keys = (hashes & ~_LOW_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & _LOW_BITS_MASK).view(np.int64)


def _remove_word_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[bytes, list[int]]:
    """Remove the words in ``spans`` and return the cleaned text and emptied line numbers.

    Whitespace after a removed word is dropped, but lines keep leading and trailing whitespace.
    """
    lines = text.split(b"\n")
    word_counts = [len(line.split()) for line in lines]
    keep_mask = bytearray(b"\1") * sum(word_counts)
    emptied_lines = []
    offset = 0
    for start, size in spans:
        keep_mask[start : start + size] = bytes(size)
    for line_number, (line, n_words) in enumerate(zip(lines, word_counts)):
        line_mask = keep_mask[offset : offset + n_words]
        offset = offset + n_words
        if 0 in line_mask:
            remaining_text = (
                b"".join(compress(_WORD_PATTERN.findall(line), line_mask)).rstrip()
                if 1 in line_mask
                else b""
            )
            lines[line_number] = (
                line[: -len(line.lstrip())]
                + remaining_text
                + line[len(line.rstrip()) :]
            )
            if not remaining_text:
                emptied_lines.append(line_number)
    return b"\n".join(lines), emptied_lines
