"""Detect and redact PII: email addresses, IP addresses, payment card numbers and phone numbers.

Matches of the strict patterns are always accepted. Looser patterns generate many more overlapping
candidates, which gradient-boosted trees score by format and context. A held-out set is used to
calibrate the scores into probabilities and to select a decision threshold for each PII kind.

The trees are trained with MLlib. Inference runs in the UDF that generates the candidates, which
avoids shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.batches import apply_text_udf
from haulbook.llm.personal_spans import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_candidate_spans,
    extract_span_features,
    find_strict_spans,
)
from haulbook.operators.execution import materialize_as_table, scratch_path
from haulbook.operators.rows import aliased, project

CANDIDATE_BATCH_SIZE = 4096

_SPAN_SCHEMA = "kind string, start long, end long"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_DETECTED_SPAN_TYPE = pa.struct(
    [*_SPAN_FIELDS, ("strict", pa.bool_()), ("probability", pa.float64())]
)
_SPAN_FEATURES_TYPE = pa.struct([*_SPAN_FIELDS, ("features", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the gradient-boosted trees.

    Up to ``max_examples`` annotated texts are sampled by hash, and a third of them are held out.
    Each kind's threshold is the lowest probability of at least 0.5 that achieves ``precision`` on
    the held-out set.
    """

    max_examples: int = 50_000
    trees: int = 12
    depth: int = 6
    learning_rate: float = 0.5
    precision: float = 0.98


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees as arrays indexed by (tree, node). A leaf's children both point to itself."""

    features: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the raw margin of each feature row: the sum of its leaf values over all trees."""
        tree_ids = np.arange(len(self.values))
        nodes = np.zeros((len(feature_matrix), len(tree_ids)), np.int64)
        prev_nodes = None
        while not np.array_equal(nodes, prev_nodes):
            idx = tree_ids, nodes
            goes_left = (
                np.take_along_axis(feature_matrix, self.features[idx], 1)
                <= self.cuts[idx]
            )
            prev_nodes = nodes
            nodes = np.where(goes_left, self.lefts[idx], self.rights[idx])
        return self.values[tree_ids, nodes].sum(axis=1)


@dataclass(frozen=True)
class PersonalDataModel:
    """A PII detector: tree ensemble, probability calibration curve and per-kind thresholds."""

    trees: TreeEnsemble
    margins: np.ndarray
    probabilities: np.ndarray
    thresholds: dict[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, sorted by kind and then by start offset.

        Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``strict`` flag
        and a ``probability``. Overlapping candidates are resolved by highest probability, then
        longest span, then earliest start. Null or empty text yields no spans. Rows are processed
        independently, so duplicate rows, ids and other columns do not affect the result.
        """
        return_type = (
            f"array<struct<{_SPAN_SCHEMA}, strict boolean, probability double>>"
        )
        return apply_text_udf(
            lambda texts: pa.array(self._found(texts), pa.list_(_DETECTED_SPAN_TYPE)),
            return_type,
            text,
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(_mask_spans, texts.to_pylist(), self._found(texts)), pa.string()
            )

        return F.when(F.isnotnull(text), apply_text_udf(redact_batch, "string", text))

    def _found(self, texts: pa.Array) -> list[list[tuple]]:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        texts_by_row = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        candidates = (
            (row, span)
            for row in texts_by_row
            for span in find_candidate_spans(texts_by_row[row])
        )
        accepted_by_row = {row: {} for row in texts_by_row}
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(texts_by_row[row], span) for row, span in batch],
                float,
            )
            probabilities = np.interp(
                self.trees.margins(features), self.margins, self.probabilities
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds.get(span.kind, np.inf):
                    accepted_by_row[row][span] = probability
        detected_spans = [[] for _ in range(len(texts))]
        for row, text in texts_by_row.items():
            detected_spans[row] = _select_spans(text, accepted_by_row[row])
        return detected_spans


def fit_personal_data_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PersonalDataModel:
    """Train on ``text`` and its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    Null spans are treated as empty. Raises ``ValueError`` if the texts yield too few candidates for
    training and calibration.
    """
    sampled = examples.orderBy(F.xxhash64("text")).limit(config.max_examples)
    candidates = build_labelled_candidates(
        materialize_as_table(sampled.select("text", "spans"))
    )
    train_set = candidates.filter("NOT held_out")
    calibration_set = candidates.filter("held_out")
    if train_set.isEmpty() or calibration_set.isEmpty():
        raise ValueError("the examples hold too little that looks like personal data")
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.learning_rate,
        minInstancesPerNode=5,
        seed=0,
    ).fit(train_set)
    margin = vector_to_array("rawPrediction")[1]
    scored = materialize_as_table(
        project(gbt_model.transform(calibration_set), "kind", "label", margin=margin)
    )
    calibrator = IsotonicRegression(
        featuresCol="margin", predictionCol="probability"
    ).fit(scored)
    return PersonalDataModel(
        extract_trees(examples.sparkSession, gbt_model),
        calibrator.boundaries.toArray(),
        calibrator.predictions.toArray(),
        _select_thresholds(calibrator.transform(scored), config.precision),
    )


def build_labelled_candidates(examples: DataFrame) -> DataFrame:
    """Return each candidate's ``kind``, ``features``, ``label`` and per-text ``held_out`` flag."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        featurized = [
            [
                (*span, list(map(float, extract_span_features(text, span))))
                for span in find_candidate_spans(text)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(featurized, pa.list_(_SPAN_FEATURES_TYPE))

    candidates = apply_text_udf(
        featurize_batch,
        f"array<struct<{_SPAN_SCHEMA}, features array<double>>>",
        "text",
    )
    matches_annotation = (
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end)"
    )
    labelled = project(
        examples.select("text", "spans", F.inline(candidates)),
        "kind",
        features=array_to_vector("features"),
        label=f"double(nvl({matches_annotation}, false))",
        held_out="pmod(hash(text), 3) = 0",
    )
    return materialize_as_table(labelled)


def extract_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> TreeEnsemble:
    """Convert an MLlib model to a ``TreeEnsemble`` by saving it and reading back its node table."""
    with scratch_path(spark, "boosted-trees") as path:
        gbt_model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    weights = gbt_model.treeWeights
    node_table = np.zeros((5, len(weights), 1 + max(node.id for node in nodes)))
    for node in nodes:
        if node.leftChild < 0:
            node_fields = 0, 0, node.id, node.id, node.prediction * weights[node.treeID]
        else:
            threshold = node.split.leftCategoriesOrThreshold[0]
            node_fields = (
                node.split.featureIndex,
                threshold,
                node.leftChild,
                node.rightChild,
                0,
            )
        node_table[:, node.treeID, node.id] = node_fields
    features, thresholds, left_ids, right_ids, values = node_table
    return TreeEnsemble(
        features.astype(int),
        thresholds,
        left_ids.astype(int),
        right_ids.astype(int),
        values,
    )


def _select_thresholds(
    predictions: DataFrame, min_precision: float
) -> dict[str, float]:
    """Return each kind's lowest threshold of at least 0.5 that achieves ``min_precision``.

    A kind that never achieves it is omitted, so only its strict matches are reported.
    """
    metrics = predictions.filter("probability >= 0.5").groupBy("kind", "probability")
    metrics = metrics.agg(*aliased(right="sum(label)", taken="count(*)"))
    window_clause = "OVER (PARTITION BY kind ORDER BY probability DESC)"
    metrics = project(
        metrics,
        "*",
        precision=f"sum(right) {window_clause} / sum(taken) {window_clause}",
    )
    eligible = metrics.filter(F.col("precision") >= min_precision)
    return dict(eligible.groupBy("kind").agg(F.min("probability")).collect())


def _select_spans(text: str, probabilities: dict[Span, float]) -> list[tuple]:
    """Return all strict spans, plus mutually non-overlapping candidates that cover more text."""
    selected = []
    strict_mask = bytearray(len(text))
    candidate_mask = bytearray(len(text))
    for span in find_strict_spans(text):
        selected.append((*span, True, 1.0))
        strict_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for span in sorted(
        probabilities,
        key=lambda span: (-probabilities[span], span.start - span.end, span.start),
    ):
        span_slice = slice(span.start, span.end)
        if not any(candidate_mask[span_slice]):
            candidate_mask[span_slice] = b"\1" * (span.end - span.start)
            if not all(strict_mask[span_slice]):
                selected.append((*span, False, probabilities[span]))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
