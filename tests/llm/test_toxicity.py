"""Tests for the toxicity classifier on held-out documents and neutral identity mentions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from haulbook.llm.queries import table, toxicity_scores
from haulbook.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    make_identity_swapper,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import create_dataframe, collect_sorted_rows

FILLER = (
    "the people who live next door came to see our garden today and they were".split()
)


def make_labels(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, toxic int")


def make_biased_sentences():
    """Yield synthetic labeled sentences in which one identity term appears mostly in toxic text."""
    rng = Random(4)
    for doc_id in range(1200):
        toxic = int(doc_id % 3 == 0)
        group = "gay" if rng.random() < (0.9 if toxic else 0.01) else "straight"
        ending = rng.choice(
            ["stupid", "worthless", "so"] if toxic else ["kind", "here", "so"]
        )
        yield doc_id, " ".join([*rng.sample(FILLER, 8), group, ending]), toxic


def test_classifies_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, folder).filter("held_out")
    by_label = scored_df.join(table(spark, folder, "labels"), "doc_id").groupBy("toxic")
    positive_rates = dict(by_label.agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_pairing_removes_identity_bias_and_still_flags_insults(spark):
    rows = list(make_biased_sentences())
    documents_df = make_corpus(spark, [row[:2] for row in rows])
    labels_df = make_labels(spark, [row[::2] for row in rows])
    endings = ["gay", "straight", "straight and stupid"]
    eval_df = make_corpus(
        spark, enumerate(f"the people who live next door were {end}" for end in endings)
    )

    def fit_and_score(config):
        model = fit_toxicity(documents_df, labels_df, config)
        return [
            score
            for _, score in collect_sorted_rows(
                eval_df.select("doc_id", model.score("text"))
            )
        ]

    assert fit_and_score(TrainingConfig(pairing=0))[0] > 0.5
    mention_score, control_score, insult_score = fit_and_score(TrainingConfig())
    assert mention_score < 0.5 < insult_score and mention_score == pytest.approx(
        control_score, abs=0.1
    )


def test_swapper_matches_whole_terms_and_returns_only_matching_sentences():
    swap = make_identity_swapper([("man", "woman")])
    assert swap("Many came. A Man left!\nA woman") == [
        (" a man left", " a woman left"),
        ("a woman", "a man"),
    ]


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd, empty):
    labels_df = make_labels(
        spark, [(1, 0), (2, None), (None, 1), (4, 0), (6, 1), (6, 0), (7, 0), (99, 1)]
    )
    model = fit_toxicity(odd, labels_df)
    scores = [row[0] for row in odd.select(model.score("text")).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 for score in scores
    )
    assert collect_sorted_rows(drop_toxic(odd, model)) == collect_sorted_rows(odd)
    assert collect_sorted_rows(drop_toxic(empty, fit_toxicity(empty, labels_df))) == []


@pytest.mark.parametrize(
    ("known", "kept"), [([], True), ([(4, 0)], True), ([(4, 1)], False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, odd, known, kept):
    model = fit_toxicity(odd, make_labels(spark, known))
    assert drop_toxic(odd, model).count() == kept * len(EDGE_CASE_ROWS)
