"""Test line and passage deduplication against hand-written cases and a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from haulbook.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    find_repeated_lines,
)
from haulbook.llm.queries import deduplicated_lines
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_duplicate_lines(texts, config):
    """Return each document's line numbers in repeated runs that are long or frequent enough."""
    line_counts = Counter(
        line.strip() for text in texts.values() for line in text.split("\n")
    )
    min_run_words = min(config.min_words, config.min_line_words)
    occurrences = {}
    removed_lines = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        numbered_lines = [
            (n, line.strip()) for n, line in enumerate(text.split("\n")) if line.strip()
        ]
        lines = [line for _, line in numbered_lines]
        for i, line in enumerate(lines):
            for other_lines, start in occurrences.setdefault(line, []):
                pairs = zip(lines[i:], other_lines[start:])
                run = numbered_lines[
                    i : i + [*(a == b for a, b in pairs), False].index(False)
                ]
                n_words = sum(len(line.split()) for _, line in run)
                if len(run) >= config.min_lines or n_words >= min_run_words:
                    removed_lines[doc_id].update(n for n, _ in run)
                if line_counts[line] >= config.min_copies:
                    removed_lines[doc_id].add(numbered_lines[i][0])
            occurrences[line].append((lines, i))
    return removed_lines


def brute_force_word_dedup(texts, config):
    """Deduplicate lines and word windows, returning removed line numbers and remaining texts."""
    seen_windows = set()
    removed_lines = brute_force_duplicate_lines(texts, config)
    deduped_texts = {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions, output_lines, offset = text.split(), set(), [], 0
        for start in range(len(words) - config.min_words + 1):
            window = " ".join(words[start : start + config.min_words])
            if window in seen_windows:
                duplicate_positions.update(range(start, start + config.min_words))
            seen_windows.add(window)
        for line_number, line in enumerate(text.split("\n")):
            line_words = re.findall(r"\S+\s*", line)
            remaining = "".join(
                word
                for n, word in enumerate(line_words, offset)
                if n not in duplicate_positions
            ).strip()
            offset += len(line_words)
            if line_words and not remaining:
                removed_lines[doc_id].add(line_number)
            if line_number not in removed_lines[doc_id]:
                output_lines.append(line.replace(line.strip(), remaining))
        deduped_texts[doc_id] = "\n".join(output_lines)
    return removed_lines, deduped_texts


def assert_matches_brute_force(spark, texts, config):
    rows = find_repeated_lines(make_corpus(spark, texts.items()), config).collect()
    removed_lines, expected_texts = brute_force_word_dedup(texts, config)
    assert {row.doc_id: set(row.removed_lines) for row in rows} == removed_lines
    assert {row.doc_id: row.text for row in rows} == expected_texts


def test_sample_matches_brute_force(spark, sample_folder, sample_texts):
    removed_lines, expected_texts = brute_force_word_dedup(
        sample_texts, LineDedupConfig()
    )
    assert any(removed_lines.values())
    assert (
        dict(
            collect_sorted_rows(
                deduplicated_lines(spark, sample_folder), "doc_id", "text"
            )
        )
        == expected_texts
    )


@pytest.mark.parametrize(
    "rule",
    [
        *(LineDedupConfig(1, 50), LineDedupConfig(3, 6), LineDedupConfig(5, 12)),
        # No line reaches the frequency threshold, so only repeated runs trigger removal.
        *(
            LineDedupConfig(3, 6, 6, 1000),
            LineDedupConfig(5, 12, 12, 1000),
            LineDedupConfig(3, 50, 6, 1000),
        ),
    ],
)
def test_low_cardinality_lines_match_brute_force(spark, without_broadcast, rule):
    rng = Random(2)
    lines = ["", *(generate_text(n, n) for n in (1, 2, 3, 5)), "x"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(14)))
        for doc_id in range(60)
    }
    assert_matches_brute_force(spark, texts, rule)


def test_small_vocabulary_matches_brute_force(spark):
    rng = Random(3)
    words = ["a ", "b ", "é\t", "a  ", "b ", "a\n"]
    texts = {
        doc_id: "".join(rng.choices(words, k=rng.randrange(90))) for doc_id in range(80)
    }
    assert_matches_brute_force(spark, texts, LineDedupConfig(3, 11))


def test_removes_inline_duplicate_passage_and_preserves_surrounding_words(spark):
    passage = generate_text(1, 50)
    texts = [
        (1, f"first {passage} copy"),
        (2, f"über {passage} après"),
        (3, f"wrapped {generate_text(1, 50, per_line=20)} anew"),
        (4, f"too {generate_text(1, 49)} short"),
        (5, f"twice {generate_text(5, 70)} in {generate_text(5, 70)} one"),
    ]
    assert collect_sorted_rows(find_repeated_lines(make_corpus(spark, texts))) == [
        (1, 1, [], texts[0][1]),
        (2, 1, [], "über après"),
        (3, 3, [1], "wrapped\nanew"),
        (4, 1, [], texts[3][1]),
        (5, 1, [], f"twice {generate_text(5, 70)} in one"),
    ]


def test_extends_matches_in_both_directions_and_preserves_short_repeats(spark):
    long_line = generate_text(1, 50)
    shorter_line = generate_text(2, 49)
    texts = [
        (1, f"one\nhead\n{long_line}\ntail\n{shorter_line}"),
        (2, f"two\n head \r\n\n{long_line}\ntail\nend\n{shorter_line}"),
        (3, "one\nhead"),
        (4, "a\nb\na\nb\na\nb"),
        (None, long_line),
    ]
    assert collect_sorted_rows(find_repeated_lines(make_corpus(spark, texts))) == [
        (None, 1, [0], ""),
        (1, 5, [], texts[0][1]),
        (2, 7, [1, 3, 4, 6], "two\n\nend"),
        (3, 2, [], "one\nhead"),
        (4, 6, [2, 3, 4, 5], "a\nb"),
    ]
    assert collect_sorted_rows(
        drop_repeated_lines(make_corpus(spark, texts)), "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_removes_isolated_duplicate_line_if_long_or_frequent(spark):
    cases = [
        ("Share this", 10, True),
        ("Thank you", 9, False),
        (generate_text(1, 8), 2, True),
        (generate_text(2, 7), 2, False),
        (generate_text(3, 8, per_line=4), 2, True),
    ]
    texts, expected = [], []
    for line, n_copies, should_remove in cases:
        for copy_index in range(n_copies):
            doc_id = len(texts)
            texts.append((doc_id, f"before {doc_id}\n{line}\nafter {doc_id}"))
            expected.append(
                (doc_id, f"before {doc_id}\nafter {doc_id}")
                if should_remove and copy_index
                else texts[-1]
            )
    # Duplicate input rows must not increase a line's occurrence count.
    result_df = find_repeated_lines(make_corpus(spark, texts * 2))
    assert_same_rows(collect_sorted_rows(result_df, "doc_id", "text"), expected * 2)


def test_edge_case_rows_are_unchanged(odd, empty):
    assert_same_rows(
        collect_sorted_rows(find_repeated_lines(odd), "doc_id", "text"), EDGE_CASE_ROWS
    )
    deduped_df = drop_repeated_lines(odd)
    assert deduped_df.columns == odd.columns and collect_sorted_rows(
        deduped_df
    ) == collect_sorted_rows(odd)
    assert collect_sorted_rows(find_repeated_lines(empty)) == []
