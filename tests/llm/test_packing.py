"""Test that sequence packing is lossless, stays within capacity and achieves high utilization."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.packing import build_sequences, split_into_chunks, pack_chunks
from haulbook.llm.packing_plan import plan_sequences
from haulbook.llm.queries import packed_pieces, build_packing_layout
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, plain_ids, generate_text
from tests.support import create_dataframe, collect_sorted_rows


def expected_pieces(documents):
    for doc_id, text in documents:
        token_ids = np.array([*plain_ids(text), 2], "<u4")
        starts = [0, *range(len(token_ids) % 1024 or 1024, len(token_ids), 1024)]
        for chunk_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(token_ids)])
        ):
            yield doc_id, chunk_index, start, stop - start, zlib.crc32(
                token_ids[start:stop]
            )


def assert_valid_packing(packed_df, documents):
    rows = packed_df.collect()
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ]
    assert Counter(actual) == Counter(expected_pieces(documents))
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    return sum(sequence_lengths.values()) / 1024 / len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(length_counts):
    assigned_counts = Counter()
    for pattern, n_sequences in plan_sequences(length_counts, 40).items():
        assert 0 < sum(pattern) <= 40 and n_sequences > 0
        for length in pattern:
            assigned_counts[length] += n_sequences
    assert assigned_counts == length_counts


def test_plan_fills_gaps_missed_by_best_fit_with_up_to_three_chunks():
    assert plan_sequences({7: 2, 3: 2}, 10) == {(7, 3): 2}
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == {(5, 3, 2): 1, (4, 3, 3): 1}
    assert plan_sequences({45: 3, 22: 3, 20: 3, 13: 3}, 100) == {(45, 22, 20, 13): 3}


def test_plan_does_not_exceed_available_chunk_counts():
    assert plan_sequences({6: 2, 2: 1}, 10) == {(6, 2): 1, (6,): 1}


def test_sample_packing_has_high_utilization(spark, sample_folder, sample_texts):
    assert (
        assert_valid_packing(packed_pieces(spark, sample_folder), sample_texts.items())
        > 0.98
    )


def test_packs_all_edge_case_rows(odd, empty):
    assert_valid_packing(build_packing_layout(odd), EDGE_CASE_ROWS)
    assert collect_sorted_rows(build_packing_layout(empty)) == []


def test_sequences_contain_document_token_ids(spark):
    texts = {n: generate_text(n, n) for n in range(1, 9)}
    packed_df = pack_chunks(
        split_into_chunks(make_corpus(spark, texts.items()), 64), 64
    )
    for row in build_sequences(packed_df).collect():
        expected = [
            token
            for doc_id in row.doc_ids
            for token in (*plain_ids(texts.pop(doc_id)), 2)
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
    assert not texts


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            create_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
