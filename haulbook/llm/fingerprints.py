"""Document fingerprints built from invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph's digest is added to three cells of a small table. Subtracting the tables of two
versions cancels their shared paragraphs, regardless of document length, and the remaining digests
are decoded by peeling (Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", 2011). If
the difference is too large to decode, the comparison is retried with larger tables.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from haulbook.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    records,
    make_hash_seeds,
    segment_sums,
)
from haulbook.llm.batches import apply_text_udf

# A fingerprint has three rows of this many cells, enough to decode about six changed paragraphs.
DEFAULT_TABLE_WIDTH = 4
WIDTH_GROWTH_FACTOR = 4

# Each line is a paragraph. Long lines are split at the first sentence boundary after every
# 160 characters, so a small edit only affects a small part of the text.
PARAGRAPH_PATTERN = re.compile(r"\S[^\n]{0,159}[^\n.!?]{0,860}[.!?]{0,3}")

# The low bits of a digest store the paragraph length. PARAGRAPH_PATTERN guarantees that it fits.
_LENGTH_MASK = (1 << 10) - 1
_NUM_TABLE_ROWS = 3
_DIFF_SCHEMA = (
    "struct<likeness double, removed array<long>, added array<long>, cells long>"
)

Digests = tuple[np.ndarray, np.ndarray]
DecodedEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_paragraph_digests(text: str) -> Iterator[tuple[str, int]]:
    """Yield each paragraph with its unsigned digest. Duplicate paragraphs get distinct digests."""
    occurrences: dict[str, int] = {}
    for paragraph in PARAGRAPH_PATTERN.findall(text):
        occurrence = occurrences[paragraph] = occurrences.get(paragraph, -1) + 1
        hash_value = xxh3_64_intdigest(paragraph.encode(), occurrence)
        yield paragraph, hash_value & ~_LENGTH_MASK | len(paragraph)


def fingerprint(text: Column | str, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Return a deterministic, fixed-size fingerprint string. Null and blank texts get the same value."""
    return apply_text_udf(
        lambda texts: _encode_fingerprints(_compute_digests(texts), width),
        "string",
        text,
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two versions using only their stored fingerprints, which must have the same width.

    Returns the diff struct described in ``compare_versions``, or null if the difference is too large
    to decode or either fingerprint is null. Only those rows require the original texts.
    """

    def compare_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pairs = list(zip(old_batch.to_pylist(), new_batch.to_pylist()))
        valid_rows = np.flatnonzero([all(pair) for pair in pairs])
        buffer = b"".join(
            base64.b64decode(encoded) for row in valid_rows for encoded in pairs[row]
        )
        size = (
            len(buffer) // (16 * len(valid_rows))
            if len(valid_rows)
            else 1 + 3 * _NUM_TABLE_ROWS
        )
        values = np.frombuffer(buffer, "<u8").reshape(len(valid_rows), 2, size)
        cell_diffs = (values[:, 0, 1:] - values[:, 1, 1:]).reshape(
            len(valid_rows), 3, size // 3
        )
        (table_indices, *entries), is_decoded = _decode_iblts(
            cell_diffs.swapaxes(0, 1).copy()
        )
        lengths, cells_used = np.zeros((2, len(pairs)), np.int64)
        lengths[valid_rows], cells_used[valid_rows[is_decoded]] = (
            values[:, :, 0].sum(axis=1),
            size // 3,
        )
        return _build_diffs((valid_rows[table_indices], *entries), lengths, cells_used)

    return apply_text_udf(compare_batch, _DIFF_SCHEMA, old, new)


def compare_versions(
    text: Column | str, *versions: Column | str, width: int = DEFAULT_TABLE_WIDTH
) -> Column:
    """Return a struct with the ``fingerprints`` of a text and its versions, and each version's ``changes``.

    Each diff has the ``removed`` and ``added`` digests, the number of ``cells`` used to decode them,
    and ``likeness``: the fraction of both texts' characters that belong to shared paragraphs,
    ignoring order. Null is treated as empty text, and two texts without paragraphs have likeness 1.
    Rows are processed independently, so duplicate rows, ids and other columns have no effect.
    """

    def compare_batch(*texts: pa.Array) -> pa.Array:
        base, *others = digests = [_compute_digests(version) for version in texts]
        return records(
            fingerprints=_zip_arrays(
                [_encode_fingerprints(version, width) for version in digests]
            ),
            changes=_zip_arrays(
                [_reconcile_digests(base, other, width) for other in others]
            ),
        )

    return_type = f"fingerprints array<string>, changes array<{_DIFF_SCHEMA}>"
    return apply_text_udf(compare_batch, return_type, text, *versions)


def _zip_arrays(columns: list[pa.Array]) -> pa.Array:
    order = (
        np.arange(len(columns) * len(columns[0])).reshape(len(columns), -1).T.ravel()
    )
    return to_list_array(
        pa.concat_arrays(columns).take(order),
        np.arange(0, len(order) + 1, len(columns)),
    )


def _compute_digests(texts: pa.Array) -> Digests:
    digests = [
        [digest for _, digest in iter_paragraph_digests(text)]
        for text in texts.to_pylist()
    ]
    list_array = pa.array(digests, pa.large_list(pa.uint64()))
    return list_array.values.to_numpy(), list_array.offsets.to_numpy()


def _sum_paragraph_lengths(digests: Digests) -> np.ndarray:
    return segment_sums(digests[0] & _LENGTH_MASK, digests[1])


def _add(
    tables: np.ndarray,
    table_indices: np.ndarray,
    digests: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add digests in place to tables indexed by field (count, digest sum, checksum), table and cell."""
    width = tables.shape[2] // _NUM_TABLE_ROWS
    deltas = counts, counts * digests, counts * mix64(digests)
    for row, seed in enumerate(mix64(make_hash_seeds(_NUM_TABLE_ROWS) + width)):
        cells = (table_indices * _NUM_TABLE_ROWS + row) * width + (
            mix64(digests ^ seed) % width
        ).view(np.int64)
        for field, delta in zip(tables, deltas):
            np.add.at(field.ravel(), cells, delta)


def _build_iblts(digests: Digests, rows: np.ndarray, width: int) -> np.ndarray:
    values, offsets = digests
    sizes = np.diff(offsets)[rows]
    tables = np.zeros((3, len(rows), _NUM_TABLE_ROWS * width), np.uint64)
    selected = values[concat_ranges(offsets[rows], sizes)]
    _add(tables, sizes_to_parent_indices(sizes), selected, np.ones_like(selected))
    return tables


def _encode_fingerprints(digests: Digests, width: int) -> pa.Array:
    lengths = _sum_paragraph_lengths(digests)
    values = np.column_stack(
        [lengths, *_build_iblts(digests, np.arange(len(lengths)), width)]
    )
    return pa.array(
        [base64.b64encode(row.tobytes()) for row in values.astype("<u8")], pa.string()
    )


def _decode_iblts(tables: np.ndarray) -> tuple[DecodedEntries, np.ndarray]:
    """Return the (table index, digest, sign) entries of fully decoded tables, and a mask of those tables."""
    counts, digest_sums, checksums = (field.ravel() for field in tables)
    peeled = []
    while not peeled or len(peeled[-1][0]):
        cells = np.flatnonzero(np.abs(counts.view(np.int64)) == 1)
        cells = cells[
            counts[cells] * mix64(counts[cells] * digest_sums[cells])
            == checksums[cells]
        ]
        table_indices = cells // tables.shape[2]
        _, unique_indices = np.unique(
            digest_sums[cells] + mix64(table_indices.view(np.uint64)), return_index=True
        )
        table_indices = table_indices[unique_indices]
        signs = counts[cells[unique_indices]]
        peeled.append(
            (table_indices, signs * digest_sums[cells[unique_indices]], signs)
        )
        _add(tables, table_indices, peeled[-1][1], -signs)
    is_decoded = ~tables.any(axis=(0, 2))
    table_indices, digests, signs = map(np.concatenate, zip(*peeled))
    entry_mask = is_decoded[table_indices]
    return (
        table_indices[entry_mask],
        digests[entry_mask],
        signs[entry_mask],
    ), is_decoded


def _reconcile_digests(old: Digests, new: Digests, width: int) -> pa.Array:
    lengths = _sum_paragraph_lengths(old) + _sum_paragraph_lengths(new)
    pending = np.arange(len(lengths))
    cells_used = np.zeros(len(lengths), np.int64)
    results = []
    while len(pending):
        (table_indices, *entries), is_decoded = _decode_iblts(
            _build_iblts(old, pending, width) - _build_iblts(new, pending, width)
        )
        results.append((pending[table_indices], *entries))
        cells_used[pending[is_decoded]] = _NUM_TABLE_ROWS * width
        pending = pending[~is_decoded]
        width = width * WIDTH_GROWTH_FACTOR
    return _build_diffs(tuple(map(np.concatenate, zip(*results))), lengths, cells_used)


def _build_diffs(
    entries: DecodedEntries, lengths: np.ndarray, cells_used: np.ndarray
) -> pa.Array:
    order = np.lexsort(entries[1::-1])
    row_indices, digests, signs = (values[order] for values in entries)

    def group_digests_by_row(mask: np.ndarray) -> pa.Array:
        return to_list_array(
            digests[mask],
            np.searchsorted(row_indices[mask], np.arange(len(lengths) + 1)),
        )

    changed_chars = np.bincount(row_indices, digests & _LENGTH_MASK, len(lengths))
    diffs = records(
        likeness=1 - changed_chars / np.maximum(lengths, 1),
        removed=group_digests_by_row(signs == 1),
        added=group_digests_by_row(signs != 1),
        cells=cells_used,
    )
    return diffs.take(pa.array(np.arange(len(cells_used)), mask=cells_used == 0))
