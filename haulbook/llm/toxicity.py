"""A toxicity classifier regularised to be insensitive to the identity terms in a sentence.

The model is a logistic regression on length-normalised word and prefix frequencies, trained with
counterfactual logit pairing (Garg et al., "Counterfactual fairness in text classification through
robustness", 2019). Counterfactuals are generated by swapping identity terms in the labelled
sentences. Each pair's feature difference is added as two examples, one per label, whose combined
loss is minimal when the swap leaves the score unchanged and grows with the logit difference.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    sizes_to_parent_indices,
    lookup_indices,
    records,
)
from haulbook.llm.batches import apply_text_udf
from haulbook.llm.words import split_letter_words, pack_uint64
from haulbook.operators.execution import (
    materialize_as_table,
    materialize_with_metrics,
    scratch_path,
)
from haulbook.operators.rows import aliased, project

# Terms within a tuple are interchangeable when generating counterfactuals.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "mexican",
        "chinese",
        "indian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Word prefix lengths in bytes. Prefix features generalise to other inflections of a word.
STEM_SIZES = (4, 5, 6, 7)

# Length normalisation: counts are divided by (words + DAMPING_WORDS) ** DILUTION, rescaled so that
# the divisor is 1 for a text of TYPICAL_WORD_COUNT words.
DAMPING_WORDS = 20
TYPICAL_WORD_COUNT = 100
DILUTION = 0.75

# The intercept is an explicit feature because difference vectors must not include one. This large
# value makes its regularisation penalty negligible.
_INTERCEPT = 100.0
_VECTOR_SCHEMA = (
    "struct<type tinyint, size int, indices array<int>, values array<double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training samples at most ``max_examples`` labelled documents by id hash and selects the top
    ``max_features`` features whose G statistic is at least ``min_evidence``. ``pairing`` is the
    weight of a counterfactual pair relative to a labelled document; 0 disables logit pairing.
    """

    max_examples: int = 40_000
    max_features: int = 4096
    min_evidence: float = 8.0
    shrinkage: float = 1.0
    pairing: float = 4.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the intercept."""
        features = self.features
        weights = self.weights
        intercept = self.intercept

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx, scales = _extract_indexed_features(texts, features)
            logits = (
                intercept
                + np.bincount(text_idx, weights[feature_idx], len(texts)) * scales
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return apply_text_udf(predict_probabilities, "double", text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Only ``text`` is scored."""
    return documents.filter(model.score("text") < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``documents`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Null ids and labels are ignored. Texts are deduplicated and count as toxic if any duplicate is.
    Unless both classes are present the score is constant, and high only if all examples are toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(*aliased(label="max(double(int(toxic) > 0))"))
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples, metrics = materialize_with_metrics(
        labelled.groupBy("text").agg(*aliased(label="max(label)")),
        materialize_as_table,
        toxic="count_if(label = 1)",
        clean="count_if(label = 0)",
    )
    num_toxic = metrics["toxic"]
    num_clean = metrics["clean"]
    if not num_toxic or not num_clean:
        odds = (num_toxic + 0.5) / (num_clean + 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), math.log(odds))
    features = _select_features(examples, num_toxic, num_clean, config)
    *weights, intercept = _fit_regression(
        _build_feature_vectors(examples, features, config), config
    )
    return ToxicityModel(features, np.array(weights), intercept * _INTERCEPT)


def make_identity_swapper(
    groups: Sequence[Sequence[str]],
) -> Callable[[str], list[tuple[str, str]]]:
    """Build a function that maps a text to lowercased (original, counterfactual) sentence pairs.

    Only sentences that contain an identity term produce a pair.
    """
    substitutes = {
        term: [t for t in group if t != term] for group in groups for term in group
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b")

    def swap_terms(sentence: str) -> str:
        seed = zlib.crc32(sentence.encode())
        return pattern.sub(
            lambda m: substitutes[m[0]][seed % len(substitutes[m[0]])], sentence
        )

    def make_pairs(text: str) -> list[tuple[str, str]]:
        sentences = re.split(r"[.!?\n]", text.lower())
        return [
            (sentence, swap_terms(sentence))
            for sentence in filter(pattern.search, sentences)
        ]

    return make_pairs


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and prefix, and per-text normalisation factors."""
    words = split_letter_words(texts)
    text_idx = [sizes_to_parent_indices(words.counts)]
    hashes = [words.hashes()]
    for size in STEM_SIZES:
        long_words = np.flatnonzero(words.sizes >= size)
        text_idx.append(text_idx[0][long_words])
        hashes.append(mix64(pack_uint64(words.data, words.starts[long_words], size)))
    scales = (
        (TYPICAL_WORD_COUNT + DAMPING_WORDS) / (words.counts + DAMPING_WORDS)
    ) ** DILUTION
    return np.concatenate(text_idx), np.concatenate(hashes), scales


def _extract_indexed_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_features``, but restricted to ``features`` and returning indices instead of hashes."""
    text_idx, hashes, scales = _features(texts)
    feature_idx = lookup_indices(features, hashes)
    matched = np.flatnonzero(feature_idx < len(features))
    return text_idx[matched], feature_idx[matched], scales


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> np.ndarray:
    """Return the top feature hashes, ranked by a G-test of feature presence against the label."""

    def extract_distinct_hashes(texts: pa.Array) -> pa.Array:
        text_idx, hashes, _ = _features(texts)
        by_text = hashes[np.argsort(text_idx, kind="stable")]
        ends = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
        distinct = [
            _deduplicate_sorted(group) for group in np.split(by_text, ends[:-1])
        ]
        return to_list_array(
            np.concatenate(distinct),
            sizes_to_offsets(np.array([len(group) for group in distinct])),
        )

    def build_g_term(count: str, total: str, prior: float) -> str:
        return f"IF({count} > 0, ({count}) * ln(({count}) / (({total}) * {prior}D)), 0)"

    exploded = examples.select(
        "label",
        F.explode(apply_text_udf(extract_distinct_hashes, "array<long>", "text")),
    )
    counts = exploded.groupBy("col").agg(*aliased(n="count(*)", bad="sum(label)"))
    num_examples = num_toxic + num_clean
    g_terms = [
        build_g_term("bad", "n", num_toxic / num_examples),
        build_g_term("n - bad", "n", num_clean / num_examples),
        build_g_term(
            f"{num_toxic} - bad", f"{num_examples} - n", num_toxic / num_examples
        ),
        build_g_term(
            f"{num_clean} - n + bad", f"{num_examples} - n", num_clean / num_examples
        ),
    ]
    scored = project(counts, feature="col", evidence=f"2 * ({' + '.join(g_terms)})")
    selected = scored.filter(F.col("evidence") >= config.min_evidence)
    selected = selected.orderBy(F.desc("evidence"), "feature").limit(
        config.max_features
    )
    return np.array([row.feature for row in selected.collect()], np.int64).view(
        np.uint64
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_feature_vectors(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Build ``label``, ``weight`` and sparse ``features`` for documents and counterfactual pairs."""
    size = len(features) + 1

    def to_sparse_vectors(
        count: int, row_idx: np.ndarray, feature_idx: np.ndarray, values: np.ndarray
    ) -> pa.Array:
        flat_idx, inverse = np.unique(row_idx * size + feature_idx, return_inverse=True)
        offsets = np.searchsorted(flat_idx, np.arange(count + 1) * size)
        return records(
            type=np.zeros(count, np.int8),
            size=np.full(count, size, np.int32),
            indices=to_list_array((flat_idx % size).astype(np.int32), offsets),
            values=to_list_array(
                np.bincount(inverse, values, len(flat_idx)).astype(float), offsets
            ),
        )

    def vectorize_texts(texts: pa.Array) -> pa.Array:
        (text_idx, feature_idx, scales), count = _extract_indexed_features(
            texts, features
        ), len(texts)
        return to_sparse_vectors(
            count,
            np.append(text_idx, np.arange(count)),
            np.append(feature_idx, np.full(count, size - 1)),
            np.append(scales[text_idx], np.full(count, _INTERCEPT)),
        )

    def vectorize_pair_diffs(texts: pa.Array) -> pa.Array:
        pairs_by_text = list(
            map(make_identity_swapper(config.identity_terms), texts.to_pylist())
        )
        sentences = pa.array(
            [
                sentence
                for pairs in pairs_by_text
                for pair in pairs
                for sentence in pair
            ],
            pa.string(),
        )
        sentence_idx, feature_idx, scales = _extract_indexed_features(
            sentences, features
        )
        signed_scales = scales[sentence_idx] * (1 - 2 * (sentence_idx % 2))
        vectors = to_sparse_vectors(
            len(sentences) // 2, sentence_idx // 2, feature_idx, signed_scales
        )
        return to_list_array(
            vectors, sizes_to_offsets(np.array([len(pairs) for pairs in pairs_by_text]))
        )

    # MLlib ignores constant features. To make the intercept feature vary, clean examples are
    # negated and given label 1, which leaves their loss unchanged.
    vectorized = project(
        examples,
        "label",
        features=apply_text_udf(vectorize_texts, _VECTOR_SCHEMA, "text"),
    )
    signed_values = F.expr(
        "transform(features.values, value -> value * (2 * label - 1))"
    )
    vectors = project(
        vectorized,
        label="1D",
        weight="1D",
        features=F.col("features").withField("values", signed_values),
    )
    terms = [term for group in config.identity_terms for term in group]
    if not config.pairing or not terms:
        return vectors
    identity_examples = examples.filter(
        F.arrays_overlap(F.split(F.lower("text"), r"\PL+"), F.lit(terms))
    )
    diff_vectors = apply_text_udf(
        vectorize_pair_diffs, f"array<{_VECTOR_SCHEMA}>", "text"
    )
    pair_diffs = project(identity_examples, features=F.explode(diff_vectors))
    label_and_weight = {
        "label": "explode(array(0D, 1D))",
        "weight": f"{config.pairing / 2}D",
    }
    return vectors.unionByName(project(pair_diffs, "features", **label_and_weight))


def _fit_regression(vectors: DataFrame, config: TrainingConfig) -> np.ndarray:
    # The struct matches the Parquet layout of MLlib vectors, so it can be read back as VectorUDT.
    spark = vectors.sparkSession
    with scratch_path(spark, "toxicity-examples") as path:
        vectors.write.parquet(path)
    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    training_df = spark.read.schema(schema).parquet(path)
    reg_param = config.shrinkage / training_df.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        tol=1e-4,
    )
    return regression.fit(training_df).coefficients.toArray()
