"""Test diffs decoded from fingerprints against a direct paragraph comparison."""

from __future__ import annotations

from random import Random

import pytest

from haulbook.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    iter_paragraph_digests,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import create_dataframe, collect_sorted_rows


def versions(spark, rows):
    return create_dataframe(spark, rows, "old string, new string")


def assert_diff_matches(diff, old_text, new_text):
    old_lengths, new_lengths = (
        {d: len(p) for p, d in iter_paragraph_digests(text or "")}
        for text in (old_text, new_text)
    )
    assert {
        digest % 2**64 for digest in diff.removed
    } == old_lengths.keys() - new_lengths.keys()
    assert {
        digest % 2**64 for digest in diff.added
    } == new_lengths.keys() - old_lengths.keys()
    shared_length = 2 * sum(
        old_lengths[digest] for digest in old_lengths.keys() & new_lengths.keys()
    )
    total_length = sum(old_lengths.values()) + sum(new_lengths.values())
    assert diff.likeness == pytest.approx(
        shared_length / total_length if total_length else 1
    )


def test_table_size_grows_to_decode_large_diffs(spark):
    rng = Random(3)
    lines = generate_text(1, 9000, per_line=3).split("\n")
    pairs = [
        (None, ""),
        ("a", None),
        ("a\na\nb", "b\na"),
        (generate_text(2, 900), generate_text(2, 800)),
    ]
    for size in [*range(40), 300, 2000]:
        pairs.append(
            tuple("\n".join(rng.sample(lines[: 2 * size], size)) for _ in range(2))
        )
    rows = (
        versions(spark, pairs)
        .withColumn("found", compare_versions("old", "new"))
        .collect()
    )
    for old_text, new_text, comparison in rows:
        assert_diff_matches(comparison.changes[0], old_text, new_text)
    assert {12, 48, 192} < {row.found.changes[0].cells for row in rows}


def test_stored_fingerprints_recover_small_edit_in_long_text(spark):
    original = generate_text(1, 20_000, per_line=10)
    edited = original.replace(original.split("\n")[700], "a new line")
    versions_df = versions(
        spark,
        [
            (original, edited),
            (original, generate_text(2, 900, 10)),
            (original, original),
        ],
    )
    fingerprints_df = versions_df.withColumns(
        {"before": fingerprint("old"), "after": fingerprint("new")}
    )
    diffs = dict(
        fingerprints_df.select("new", compare_fingerprints("before", "after")).collect()
    )
    assert_diff_matches(diffs[edited], original, edited)
    assert diffs[original].likeness == 1 and diffs[generate_text(2, 900, 10)] is None
    null_df = versions(spark, [(None, None)])
    assert collect_sorted_rows(null_df.select(compare_fingerprints("old", "new"))) == [
        (None,)
    ]


def test_paragraphs_cover_full_text():
    text = (
        f"{generate_text(1, 400)}. {generate_text(2, 30)}!!!!! Short.\n\n{'y' * 5000}"
    )
    paragraphs = [paragraph for paragraph, _ in iter_paragraph_digests(text)]
    assert "".join("".join(paragraphs).split()) == "".join(text.split())
    assert max(map(len, paragraphs)) < 1024


def test_edge_case_rows_have_fixed_size_fingerprints(odd, empty):
    rows = odd.select(
        "text", fingerprint("text"), compare_versions("text", "text")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {len(row[1]) for row in rows} == {396}
    assert all(row[2].fingerprints == [row[1]] * 2 for row in rows)
    assert len({row[1] for row in rows}) == len(
        {(row.text or "").strip() for row in rows}
    )
    assert collect_sorted_rows(empty.select(fingerprint("text"))) == []
