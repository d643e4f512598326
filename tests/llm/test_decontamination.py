"""Test benchmark decontamination against hand-written cases and a brute-force reference."""

from __future__ import annotations

from random import Random

import pytest

from haulbook.llm import decontamination
from haulbook.llm.decontamination import (
    ContaminationConfig,
    contamination,
    drop_contaminated,
)
from haulbook.llm.queries import benchmark_contamination
from haulbook.statements import render_statement
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_matches_sql, create_dataframe, collect_sorted_rows

COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def make_benchmark(spark, rows):
    return create_dataframe(spark, rows, "item_id long, text string")


def brute_force_contamination(text, items, config):
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        window_size = min(config.window_words, len(item := item.split()))
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                n_matches = sum(
                    item[item_start + n :][:shingle_size]
                    == words[doc_start + n :][:shingle_size]
                    for n in offsets
                )
                if n_matches >= config.containment * len(offsets):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


def test_sample_contamination_matches_sql(spark, sample_folder):
    result_df = benchmark_contamination(spark, sample_folder)
    assert_matches_sql(
        result_df, render_statement("benchmark_contamination"), sample_folder
    )
    assert 0 < result_df.filter("contaminated").count() < result_df.count()


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_small_vocabulary_matches_brute_force(
    spark, without_broadcast, monkeypatch, containment
):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    rng = Random(1)
    config = ContaminationConfig(window_words=8, containment=containment)
    items = [(n, " ".join(rng.choices("abc", k=n))) for n in range(4, 24)]
    items += [(1, "d"), (2, "e a")]
    weights = [30, 30, 30, 1, 1]
    texts = [(n, " ".join(rng.choices("abcde", weights, k=n))) for n in range(90)]
    result_df = contamination(
        make_corpus(spark, texts), make_benchmark(spark, items), config
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, config))
        for doc_id, text in texts
    ]
    assert sorted(collect_sorted_rows(result_df, *COLUMNS[:4])) == expected


def test_window_threshold_and_normalization_edge_cases(spark):
    item_words = generate_text(1, 20).split()
    window = " ".join(item_words[2:15])
    items = [
        (9, " ".join(item_words)),
        (10, window),
        (3, "École 42"),
        (4, "?!"),
        (5, None),
        (None, "zz"),
    ]
    texts = [
        (1, f"{window} {generate_text(2, 247)}"),
        (2, f"{generate_text(2, 248)} {window}"),
        (3, " ".join(item_words[:12])),
        (4, ",\n_".join(item_words[3:]).upper()),
        (5, "ÉCOLE-42, école 42"),
        (6, "a zz"),
    ]
    assert collect_sorted_rows(
        contamination(make_corpus(spark, texts), make_benchmark(spark, items * 2)),
        *COLUMNS,
    ) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 12, 0, [], False),
        (4, 17, 17, ["9"], True),
        (5, 4, 2, ["3"], True),
        (6, 2, 1, [], True),
    ]


def test_edge_case_rows_are_flagged_by_text_not_id(spark, odd, empty):
    benchmark_df = make_benchmark(
        spark,
        [(1, generate_text(6, 60)), (2, generate_text(8, 9)), (3, generate_text(9, 9))],
    )
    result_df = contamination(odd, benchmark_df)
    assert result_df.count() == len(EDGE_CASE_ROWS) - 1
    assert collect_sorted_rows(result_df.filter("contaminated"), "doc_id", "n_hit") == [
        (None, 9),
        (6, 60),
        (7, 9),
    ]
    clean_df = drop_contaminated(odd, benchmark_df)
    assert (
        clean_df.columns == odd.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 4
    )
    assert drop_contaminated(odd, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(contamination(empty, benchmark_df)) == []
