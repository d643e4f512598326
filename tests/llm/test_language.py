"""Test forward-backward inference and language detection on held-out and code-switched text."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.llm.chains import compute_expected_transitions, forward_backward
from haulbook.llm.language import fit_language_model
from haulbook.llm.queries import document_languages, table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import create_dataframe, collect_sorted_rows

SENTENCES = {
    "en": "the children walked through the woods with their mother and they thought nothing of it",
    "de": "die kinder gingen mit ihrer mutter durch den wald und dachten sich überhaupt nichts",
    "ru": "дети шли через лес со своей матерью и ничего об этом не думали",
}


def test_marginals_and_transitions_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_first = np.array([1, 0, 0, 0, 1, 0], bool)
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in map(np.array, product(range(3), repeat=6)):
        transition_indices = path[:-1][~is_first[1:]], path[1:][~is_first[1:]]
        weight = np.exp(
            scores[path, range(6)].sum() + transitions[transition_indices].sum()
        )
        marginals[path, range(6)] += weight
        np.add.at(transition_counts, transition_indices, weight)
    beliefs = forward_backward(scores, transitions, is_first)
    total_weight = marginals[:, 0].sum()
    assert beliefs.marginals == pytest.approx(marginals / total_weight, abs=1e-5)
    actual = compute_expected_transitions(beliefs, transitions, is_first)
    assert actual == pytest.approx(transition_counts / total_weight, abs=1e-5)


def test_evidence_propagates_through_long_chain_and_stops_at_boundary():
    scores = np.zeros((2, 1500))
    is_first = np.isin(np.arange(1500), [0, 1000])
    scores[0, 400] = np.log(9)
    marginals = forward_backward(scores, 25 * np.eye(2), is_first).marginals
    assert marginals[0] == pytest.approx([0.9] * 1000 + [0.5] * 500, abs=1e-3)


def test_language_accuracy_on_held_out_documents(spark, sample_folder):
    predictions_df = document_languages(spark, sample_folder).filter("held_out")
    labelled_df = predictions_df.join(
        table(spark, sample_folder, "documents"), "doc_id"
    )
    assert labelled_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.97


def test_splits_code_switched_text_into_language_spans(spark):
    rows = [
        (doc_id, lang, text) for doc_id, (lang, text) in enumerate(SENTENCES.items())
    ]
    model = fit_language_model(
        create_dataframe(spark, rows, "doc_id long, lang string, text string")
    )
    segments = {
        "ru": "Дети шли через лес",
        "en": "they walked with the children",
        "de": "durch den Wald",
    }
    text = "\U0001f600 «{ru}», {en} — {de}.".format(**segments)
    prediction = make_corpus(spark, [(1, text)]).select(model.tag("text")).first()[0]
    assert [(lang, text[start:end]) for lang, start, end in prediction.spans] == list(
        segments.items()
    )
    assert prediction.lang == "en" and prediction.score == pytest.approx(
        5 / 12, abs=0.05
    )
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_texts_without_letters_are_undetermined(odd, empty):
    labelled_df = odd.withColumn(
        "lang", F.expr("CASE doc_id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' END")
    )
    model = fit_language_model(labelled_df)
    rows = odd.select("text", model.tag("text").alias("tagged")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, prediction in rows:
        assert prediction.lang in (
            ("a", "b") if any(map(str.isalpha, text or "")) else ("und",)
        )
        assert 0 <= prediction.score <= 1
    assert collect_sorted_rows(empty.select(model.tag("text"))) == []
    assert (
        collect_sorted_rows(
            odd.filter("text IS NULL").select(model.tag("text")["lang"])
        )
        == [("und",)] * 2
    )
    untrained_model = fit_language_model(empty.withColumn("lang", F.lit("a")))
    assert collect_sorted_rows(
        odd.select(untrained_model.tag("text")["lang"]).distinct()
    ) == [("und",)]
