"""Test the per-word encoder and token length histogram against the reference tokenizer."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulbook.llm.encoding import encode, resolve_tokenizer_path
from haulbook.llm.queries import token_length_histogram
from haulbook.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    totals,
    truncated_totals,
    with_suffix_sums,
)
from tests.llm.corpora import EDGE_CASE_ROWS, plain_ids
from tests.support import create_dataframe, collect_sorted_rows

FRAGMENTS = [*"aZst1.'\n\t\r\0\x1c\x85  　é中́", " ", " ", "'re", "<|endoftext|>"]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = encode(pa.array(texts), resolve_tokenizer_path(), end_id=2)
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [[*plain_ids(text), 2] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words. é"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode(pa.array([text, ""]), path)[0].tolist() == expected


def test_sample_histogram_and_truncated_totals_match_reference(
    spark, sample_folder, sample_texts
):
    lengths = np.array([len(plain_ids(text)) for text in sample_texts.values()])
    histogram_df = token_length_histogram(spark, sample_folder)
    assert dict(collect_sorted_rows(histogram_df, "length", "n_docs")) == Counter(
        lengths.tolist()
    )
    for row in histogram_df.collect():
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == pytest.approx((lengths <= row.length).mean())
    limits = [*range(0, 3000, 37), int(lengths.max()), 10**9]
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (
            n,
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
            (lengths > n).sum(),
        )
        for n in limits
    ]


def test_suffix_sums_and_quantiles_accumulate_across_length_buckets(spark):
    counts_df = create_dataframe(
        spark, [(0, 1), (10, 6), (70_000, 2), (900_000, 1)], "length long, n_docs long"
    )
    histogram_df = with_suffix_sums(counts_df)
    suffix_sums = collect_sorted_rows(
        histogram_df, "length", "limit_from", "docs_at_least", "truncated_tokens"
    )
    assert sorted(suffix_sums) == [
        (0, 0, 10, 0),
        (10, 1, 9, 90),
        (70_000, 11, 3, 210_060),
        (900_000, 70_001, 1, 1_040_060),
    ]
    assert collect_sorted_rows(totals(histogram_df)) == [(10, 1_040_060)]
    quantiles = dict(
        collect_sorted_rows(
            compute_length_quantiles(histogram_df, [0, 0.1, 0.7, 0.71, 1])
        )
    )
    assert quantiles == {0: 0, 0.1: 0, 0.7: 10, 0.71: 70_000, 1: 900_000}


def test_histogram_counts_all_edge_case_rows(odd, empty):
    expected = Counter(len(plain_ids(text)) for _, text in EDGE_CASE_ROWS)
    assert (
        dict(collect_sorted_rows(build_length_histogram(odd), "length", "n_docs"))
        == expected
    )
    empty_histogram_df = build_length_histogram(empty)
    assert collect_sorted_rows(empty_histogram_df) == [] and collect_sorted_rows(
        totals(empty_histogram_df)
    ) == [(0, 0)]
