"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from haulbook.llm import near_duplicates
from haulbook.llm.components import find_connected_components
from haulbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from haulbook.llm.queries import near_duplicate_components
from haulbook.llm.similarity import compute_shingle_sets, compute_sketches
from haulbook.statements import render_statement
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_matches_sql, create_dataframe, collect_sorted_rows


def brute_force_groups(texts, shingle_size):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if left_set and 5 * len(left_set & right_set) >= 4 * len(left_set | right_set):
            min_id, max_id = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in components.items()
            }
    return sorted(
        (n, len(shingle_sets[n]), components[n], n == components[n]) for n in texts
    )


def generate_near_duplicates(seed, n_docs):
    """Generate chains and clusters of near-duplicates by mutating a few words of earlier texts."""
    rng = Random(seed)
    texts = [generate_text(seed + n, 30).split() for n in range(3)]
    while len(texts) < n_docs:
        words = list(rng.choice(texts[: rng.choice([3, n_docs])]))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(30)] = f"w{rng.randrange(6)}"
        texts.append(words)
    return dict(zip(rng.sample(range(10**6), n_docs), map(" ".join, texts)))


def test_sample_components_match_sql(spark, sample_folder):
    result_df = near_duplicate_components(spark, sample_folder)
    assert_matches_sql(
        result_df, render_statement("near_duplicate_components"), sample_folder
    )


@pytest.mark.parametrize("block_bytes", [1200, 2 << 20])
def test_finds_matches_across_blocks_of_large_bucket(
    spark, without_broadcast, block_bytes
):
    texts = generate_near_duplicates(1, 400)
    config = SimilarityConfig(shingle_words=2, block_bytes=block_bytes)
    result_df = find_near_duplicate_groups(make_corpus(spark, texts.items()), config)
    assert sorted(collect_sorted_rows(result_df)) == brute_force_groups(texts, 2)


def test_skips_block_comparison_for_documents_sharing_only_boilerplate(spark):
    texts = {n: f"{generate_text(0, 70)} {generate_text(n, 25)}" for n in range(1, 300)}
    texts |= {1000 + n: f"{texts[n]} more" for n in range(1, 6)}
    config = SimilarityConfig(shingle_words=2, block_bytes=5000)
    with patch.object(
        near_duplicates, "_meetings", wraps=near_duplicates._meetings
    ) as block_pairs_spy:
        result_df = find_near_duplicate_groups(
            make_corpus(spark, texts.items()), config
        )
    assert sorted(collect_sorted_rows(result_df)) == brute_force_groups(texts, 2)
    assert block_pairs_spy.call_args.args[0].select("doc_id").distinct().count() <= 10


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    words = generate_text(1, 104).split()
    texts = {
        1: " ".join(words),
        2: " ".join(words[:84]).upper(),
        3: "\t".join(words[21:]),
        4: "École deux",
        5: "école deux",
        6: "\nÉCOLE  DEUX",
        7: "École deux",
    }
    result_df = find_near_duplicate_groups(make_corpus(spark, texts.items()))
    expected = [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
        (7, 1, 7),
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    words = generate_text(size, size).split()
    texts = pa.array([" ".join(words[: 2 * size // 3]), " ".join(words[size // 3 :])])
    left_sketch, right_sketch = compute_sketches(*compute_shingle_sets(texts, 1), 1024)
    assert max(left_sketch.max(), right_sketch.max()) >> 32 < 2048
    assert np.mean(left_sketch == right_sketch) == pytest.approx(1 / 3, abs=0.06)


def test_long_chain_in_random_order_forms_single_component(spark):
    nodes = Random(0).sample(range(500), 500)
    result_df = find_connected_components(
        create_dataframe(spark, zip(nodes, nodes[1:]), "node long, other long")
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (node, 0) for node in range(1, 500)
    ]


def test_edge_case_rows_have_no_near_duplicates(odd, empty):
    rows = find_near_duplicate_groups(odd).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.kept and row.component_id == row.doc_id for row in rows)
    assert [row.n_shingles for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert collect_sorted_rows(find_near_duplicate_groups(empty)) == []


def test_keeps_one_row_per_non_null_id_and_preserves_columns(odd):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    doc_ids = [row.doc_id for row in deduped_df.collect() if row.row == "own row"]
    assert (
        sorted(filter(None, doc_ids)) == [-(2**62), *range(1, 8), 2**62]
        and doc_ids.count(None) == 2
    )
