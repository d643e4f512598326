"""Test PII detection with strict patterns and gradient-boosted trees, including negative cases.

All addresses, card numbers and phone numbers in this file are synthetic.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier

from haulbook.llm.personal_data import (
    fit_personal_data_model,
    build_labelled_candidates,
    extract_trees,
)
from haulbook.llm.personal_examples import generate_synthetic_examples
from haulbook.llm.personal_spans import KINDS, find_candidate_spans, find_strict_spans
from haulbook.llm.queries import personal_data_spans, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ ()é07",
    "1.",
    "255.",
    "256",
    "0000",
    "4111",
    "1111",
    "b.c",
    "+1 ",
    "٣",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def examples(spark, sample_folder):
    return generate_synthetic_examples(table(spark, sample_folder, "documents"))


@pytest.fixture(scope="module")
def model(examples):
    return fit_personal_data_model(examples)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_scan_matches_reference_patterns(text):
    assert list(find_strict_spans(text)) == list(reference_spans(text))


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000} {'0' * 9000}1.2.3.4 x@y.z"
    assert [span.kind for span in find_strict_spans(text)] == ["email", "ip"]


def test_sample_retains_strict_spans_without_flagging_clean_texts(
    spark, sample_folder, sample_texts
):
    rows = personal_data_spans(spark, sample_folder).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in reference_spans(sample_texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in spans) for kind in KINDS
        )
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )


def test_model_redacts_pii_missed_by_strict_patterns(spark, model):
    expected = {
        "Write to ann [at] example [dot] org soon.": "Write to [EMAIL] soon.",
        "Our desk: (212) 555-0147, all day": "Our desk: [PHONE], all day",
        "came from 2001:db8::8a2e:7334 twice": "came from [IP] twice",
        "so +1 (569) 555-0133 4111111111111111 then": "so [PHONE] [CARD] then",
        "my phone is 2125550147 now": "my phone is [PHONE] now",
        "to ann@example.org from 10.0.0.1": "to [EMAIL] from [IP]",
    }
    non_pii_texts = [
        "my order is 2125550147 now",
        "on 2024-01-15 we met at noon.Then left",
        "std::vector",
    ]
    expected |= {text: text for text in non_pii_texts}
    redacted_df = make_corpus(spark, enumerate(expected)).select(
        "text", model.redact("text")
    )
    assert dict(collect_sorted_rows(redacted_df)) == expected


def test_candidates_include_all_digit_group_runs_of_valid_length():
    assert set(find_candidate_spans(" ".join("7" * 25))) == {
        (kind, 2 * start, 2 * (start + n_digits) - 1)
        for kind, valid_lengths in [("phone", range(7, 16)), ("card", range(13, 20))]
        for n_digits in valid_lengths
        for start in range(26 - n_digits)
    }


def test_fully_redacts_numbers_with_many_digit_groups(spark, model):
    expected = {
        "my card is 41.11.11.11.11.11.11.11 now": "my card is [CARD] now",
        "my phone is 2 1 2 5 5 5 0 1 4 7 now": "my phone is [PHONE] now",
    }
    redacted_df = make_corpus(spark, enumerate(expected)).select(
        "text", model.redact("text")
    )
    assert dict(collect_sorted_rows(redacted_df)) == expected


def test_exact_span_precision_and_recall_on_held_out_examples(spark, examples, model):
    eval_df = generate_synthetic_examples(
        make_corpus(spark, [(1, "quite other words stand around it")]), 9500
    )
    rows = eval_df.withColumn("found", model.spans("text")).tail(1500)
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted_spans = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.found
    }
    model_spans = {
        (i, *span[:3])
        for i, row in enumerate(rows)
        for span in row.found
        if not span.strict
    }
    assert len(true_spans & predicted_spans) > 0.93 * len(true_spans) and len(
        true_spans & model_spans
    ) > 0.95 * len(model_spans)


def test_extracted_tree_margins_match_mllib(spark, empty):
    candidates_df = build_labelled_candidates(generate_synthetic_examples(empty, 300))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(candidates_df)
    rows = gbt_model.transform(candidates_df).collect()
    margins = extract_trees(spark, gbt_model).margins(
        np.array([row.features for row in rows])
    )
    assert margins == pytest.approx([row.rawPrediction[1] for row in rows])


def test_edge_case_rows_are_unchanged(odd, empty, examples, model):
    assert_same_rows(
        collect_sorted_rows(odd.select("doc_id", model.redact("text"))), EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(odd.select(model.spans("text"))) == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(empty.select(model.spans("text"))) == []
    assert generate_synthetic_examples(odd, 50).filter("text IS NOT NULL").count() == 50
    with pytest.raises(ValueError, match="too little"):
        fit_personal_data_model(examples.limit(0))
