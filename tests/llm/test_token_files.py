"""Test that token files and grammar compression round-trip losslessly."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.grammar import MIN_PAIR_FREQUENCY, compress
from haulbook.llm.queries import token_file_contents
from haulbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, plain_ids, generate_text
from tests.support import collect_sorted_rows


def expected_token_bytes(text):
    return np.array([*plain_ids(text), 2], "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 99_000])), st.integers(1, 30), st.data())
def test_grammar_expands_any_range_to_original_tokens(token_ids, n_repeats, data):
    token_ids = np.array(token_ids * n_repeats, np.uint32)
    start, stop = (data.draw(st.integers(0, len(token_ids) + 1)) for _ in range(2))
    grammar = compress(token_ids)
    assert grammar.expand().tolist() == token_ids.tolist()
    assert grammar.expand(start, stop).tolist() == token_ids[start:stop].tolist()


def test_nested_rules_compress_repeated_sequences():
    grammar = compress(np.tile(np.arange(64, dtype=np.uint32), 1000))
    assert len(grammar.symbols) + len(grammar.lefts) < 100
    assert grammar.lengths.max() >= 64 * 128


def test_fully_compresses_repeat_covering_small_fraction_of_shard():
    token_ids = np.concatenate(
        [np.arange(500, 50_000), np.tile(np.arange(500), MIN_PAIR_FREQUENCY)]
    )
    grammar = compress(token_ids)
    assert len(grammar.symbols) == 49_500 + MIN_PAIR_FREQUENCY
    assert np.array_equal(grammar.expand(), token_ids)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(0, 600))
def test_compression_replaces_all_frequent_pairs(seed, vocab_size, length):
    token_ids = np.random.default_rng(seed).integers(vocab_size, size=length)
    grammar = compress(token_ids)
    symbols = grammar.symbols.tolist()
    pair_counts = Counter()
    last_index = {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if last_index.get(pair) != i - 1:
            pair_counts[pair], last_index[pair] = pair_counts[pair] + 1, i
    assert max(pair_counts.values(), default=0) < MIN_PAIR_FREQUENCY
    assert np.array_equal(grammar.expand(), token_ids)


def test_supports_symbols_beyond_16_bit_range():
    token_ids = np.tile(
        np.random.default_rng(0).permutation(70_000).astype(np.uint32), 5
    )
    grammar = compress(token_ids)
    assert len(grammar.lefts) and np.array_equal(grammar.expand(), token_ids)


def test_sample_round_trips_in_doc_id_order(spark, sample_folder, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        expected.append(
            (
                doc_id,
                start,
                len(expected_token_bytes(text)) // 4,
                zlib.crc32(expected_token_bytes(text)),
            )
        )
        start += len(expected_token_bytes(text)) // 4
    assert (
        sorted(collect_sorted_rows(token_file_contents(spark, sample_folder)))
        == expected
    )


def test_reads_only_requested_doc_id_range(spark, tmp_path):
    texts = {2 * n: generate_text(n % 7, 50) for n in range(200)} | {None: "no id"}
    write_token_files(
        make_corpus(spark, texts.items()), str(tmp_path), shard_bytes=8000
    )
    rows_by_id = {
        row.doc_id: row for row in read_token_files(spark, str(tmp_path)).collect()
    }
    for min_id, max_id in [(0, 0), (101, 150), (7, 7), (398, 999)]:
        range_rows = read_token_files(
            spark, str(tmp_path), between=(min_id, max_id)
        ).collect()
        assert sorted(range_rows) == [
            rows_by_id[n] for n in range(min_id, max_id + 1) if n in texts
        ]
    assert all(
        row.ids == expected_token_bytes(texts[doc_id])
        for doc_id, row in rows_by_id.items()
    )


def test_edge_case_rows_round_trip(spark, odd, empty, tmp_path):
    write_token_files(odd, f"{tmp_path}/odd")
    rows = read_token_files(spark, f"{tmp_path}/odd").orderBy("start").collect()
    expected = Counter(
        (doc_id, expected_token_bytes(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**62),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        2**62,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(r.n_tokens for r in rows[:-1])]
    ).tolist()
    write_token_files(empty, f"{tmp_path}/empty")
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/empty")) == []
