"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its byte trigrams, the word itself, and its entry
in a lexicon of frequent words. Learned transitions resolve ambiguous words from their neighbours,
while a run of foreign words still gets its own label. Documents have only one label each, so
training concatenates passages from different documents into code-switched sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_parent_indices,
    lookup_indices,
    concat_ranges,
    records,
    make_hash_seeds,
)
from haulbook.llm.batches import SLICE_BYTES, apply_text_udf, whole_text
from haulbook.llm.chains import compute_expected_transitions, forward_backward
from haulbook.llm.words import Words, split_letter_words, pack_uint64
from haulbook.operators.execution import materialize_as_table
from haulbook.operators.ranking import top_per_group
from haulbook.operators.rows import aliased, project

UNDETERMINED = "und"
AFFIX_SIZES = (3, 4, 5)
FEATURE_BITS = 18

_PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<lang string, start long, end long>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the CRF.

    Up to ``documents_per_language`` documents are sampled by id hash. The lexicon holds their top
    ``lexicon_words`` words by document frequency. Each document provides up to ``passages_per_document``
    evenly spaced passages of ``passage_chars`` characters, the only text collected to the driver.
    """

    documents_per_language: int = 1000
    lexicon_words: int = 50_000
    passages_per_document: int = 6
    passage_chars: int = 120
    passages_per_chain: int = 2
    passages_per_step: int = 256
    steps: int = 160
    learning_rate: float = 0.1


class _Features(NamedTuple):
    """Sparse (weight index, distinct word index) pairs, and the distinct word index at each position."""

    slots: np.ndarray
    owners: np.ndarray
    word_at: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language identification CRF: language labels, lexicon word hashes and entries, and weights."""

    languages: list[str]
    lexicon: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, text: Column | str) -> Column:
        """Return a struct with the text's overall ``lang``, its ``score`` and per-language ``spans``.

        The score is the expected fraction of words in that language; ties are broken by name. Spans
        are end-exclusive code point offsets. Returns ``und`` with score 0 if the text is null or has
        no letters, or if the model has no languages. Rows are processed independently.
        """
        if not self.languages:
            return F.expr(f"struct('{UNDETERMINED}', 0D, array())").cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        # Intermediate arrays have one row per language, so use smaller slices when there are many.
        slice_bytes = min(SLICE_BYTES, 4 * SLICE_BYTES // len(self.languages))
        return apply_text_udf(self._tagged, _PREDICTION_SCHEMA, text, size=slice_bytes)

    def _tagged(self, texts: pa.Array) -> pa.Array:
        words = split_letter_words(
            pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
        )
        text_indices = sizes_to_parent_indices(words.counts)
        is_chain_start = _mark_chain_starts(words, 1)
        scores = self._scores(self._features(words))
        marginals = forward_backward(scores, self.transitions, is_chain_start).marginals
        expected_counts = np.array(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        return records(
            lang=label_names.take(
                np.where(
                    words.counts > 0,
                    expected_counts.argmax(axis=0),
                    len(label_names) - 1,
                )
            ),
            score=np.minimum(
                expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1.0
            ),
            spans=_build_label_spans(
                words, marginals.argmax(axis=0), is_chain_start, label_names
            ),
        )

    def _features(self, words: Words) -> _Features:
        encoded = pa.array(words.hashes()).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        word_ids = encoded.indices.to_numpy()
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        starts = words.starts[word_positions]
        sizes = words.sizes[word_positions]

        feature_groups = [hashes, self.entries[lookup_indices(self.lexicon, hashes)]]
        for size in AFFIX_SIZES:
            size = np.minimum(sizes, size)
            feature_groups += [
                pack_uint64(words.data, offsets, size)
                for offsets in (starts, starts + sizes - size)
            ]
        feature_word_ids = np.concatenate(
            [
                np.tile(np.arange(len(hashes)), len(feature_groups)),
                sizes_to_parent_indices(sizes),
            ]
        )
        space_padded = np.full_like(words.data, ord(" "))
        byte_offsets = concat_ranges(starts, sizes)
        space_padded[byte_offsets] = words.data[byte_offsets]
        feature_groups.append(pack_uint64(space_padded, byte_offsets - 1, 3))
        values = np.concatenate(
            [
                group ^ seed
                for group, seed in zip(
                    feature_groups, make_hash_seeds(len(feature_groups))
                )
            ]
        )
        return _Features(
            (values * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS).view(np.int64),
            feature_word_ids,
            word_ids,
        )

    def _scores(self, features: _Features) -> np.ndarray:
        word_scores = [
            np.bincount(features.owners, row.take(features.slots))
            for row in self.weights
        ]
        return np.array(word_scores, np.float32).take(features.word_at, axis=1)

    def _gradients(
        self, words: Words, labels: np.ndarray, is_chain_start: np.ndarray
    ) -> list[np.ndarray]:
        """Compute log-likelihood gradients for the weights and transitions from labelled sequences."""
        features = self._features(words)
        posteriors = forward_backward(
            self._scores(features), self.transitions, is_chain_start
        )
        errors = (
            labels == np.arange(len(self.languages))[:, None]
        ) - posteriors.marginals
        feature_errors = (
            np.bincount(features.word_at, row).take(features.owners) for row in errors
        )
        weight_grad = np.array(
            [
                np.bincount(features.slots, row, 1 << FEATURE_BITS)
                for row in feature_errors
            ]
        )
        transition_grad = -compute_expected_transitions(
            posteriors, self.transitions, is_chain_start
        )
        non_starts = np.flatnonzero(~is_chain_start)
        np.add.at(transition_grad, (labels[non_starts - 1], labels[non_starts]), 1)
        return [weight_grad.astype(np.float32), transition_grad]


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language identification model on rows with non-null ``doc_id``, ``lang`` and ``text``.

    Duplicate rows count once. With no training examples, the model predicts ``und`` for every text.
    """
    labelled = documents.select("doc_id", "lang", "text").dropna()
    keys = labelled.select("doc_id", "lang")
    order_by = [F.xxhash64("doc_id"), "doc_id"]
    sampled_keys = top_per_group(
        keys, ["lang"], order_by, config.documents_per_language
    )
    sample = labelled.join(F.broadcast(sampled_keys), keys.columns, "left_semi")
    sample = materialize_as_table(
        project(sample, "lang", text=whole_text("text")).distinct()
    )

    passages = _extract_passages(sample, config).toArrow()
    passages = passages.sort_by([("lang", "ascending"), ("text", "ascending")])
    labels = passages["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    lexicon = _build_lexicon(sample, config).toArrow()
    model = LanguageModel(
        languages,
        lexicon["word"].to_numpy().view(np.uint64),
        np.append(lexicon["entry"].to_numpy(), 0).view(np.uint64),
        np.zeros((len(languages), 1 << FEATURE_BITS), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(languages) > 1:
        _train(
            model, passages["text"].combine_chunks(), labels.indices.to_numpy(), config
        )
    return model


def _extract_passages(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    passage_chars = config.passage_chars
    max_passages = config.passages_per_document
    stride_expr = f"greatest({passage_chars}, int(ceil(length(text) / {max_passages})))"
    starts_expr = (
        f"sequence(1, greatest(1, length(text) - {passage_chars // 2}), {stride_expr})"
    )
    passage_expr = f"explode(transform({starts_expr}, start -> substring(text, start, {passage_chars})))"
    return project(sample, "lang", text=passage_expr).filter(
        F.col("text").rlike(r"\pL")
    )


def _build_lexicon(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return frequent words, each with an ``entry`` hashing its top language and that language's binned share."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_letter_words(texts)
        return to_list_array(words.hashes(), words.bounds)

    word_hash = F.explode(
        F.array_distinct(apply_text_udf(hash_words, "array<long>", "text"))
    )
    doc_counts = project(sample, "lang", word=word_hash).groupBy("word", "lang").count()
    entry_expr = (
        "xxhash64(max(struct(count, lang)).lang, floor(4 * max(count) / sum(count)))"
    )
    word_stats = doc_counts.groupBy("word").agg(
        *aliased(entry=entry_expr, documents="sum(count)")
    )
    frequent_words = word_stats.filter("documents >= 4").orderBy(
        F.desc("documents"), "word"
    )
    return frequent_words.limit(config.lexicon_words)


def _train(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Train the model in place with AdaGrad, maximizing the likelihood of randomly concatenated passages."""
    rng = np.random.default_rng(0)
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    # Transitions get a higher rate: their score is one weight, while a word's sums about a dozen.
    learning_rates = config.learning_rate, 5 * config.learning_rate
    for _ in range(
        min(config.steps, 20 + 10 * len(labels) // config.passages_per_step)
    ):
        batch_indices = rng.integers(len(labels), size=config.passages_per_step)
        words = split_letter_words(passages.take(batch_indices))
        is_chain_start = _mark_chain_starts(words, config.passages_per_chain)
        gradients = model._gradients(
            words, np.repeat(labels[batch_indices], words.counts), is_chain_start
        )
        for param, accumulator, rate, gradient in zip(
            parameters, accumulators, learning_rates, gradients
        ):
            accumulator += gradient**2
            param += rate * gradient / np.sqrt(accumulator)


def _mark_chain_starts(words: Words, texts_per_chain: int) -> np.ndarray:
    is_chain_start = np.zeros(len(words.starts) + 1, bool)
    is_chain_start[words.bounds[::texts_per_chain]] = True
    return is_chain_start[:-1]


def _build_label_spans(
    words: Words, labels: np.ndarray, is_chain_start: np.ndarray, label_names: pa.Array
) -> pa.Array:
    """Merge consecutive words with the same label into spans for each text."""
    first_words = np.flatnonzero(is_chain_start | (labels != np.roll(labels, 1)))
    last_words = np.roll(first_words, -1) - 1
    text_starts = words.text_starts[sizes_to_parent_indices(words.counts)[first_words]]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    spans = records(
        lang=label_names.take(labels[first_words]),
        start=to_char_offsets(words.starts[first_words]) - to_char_offsets(text_starts),
        end=to_char_offsets(words.starts[last_words] + words.sizes[last_words])
        - to_char_offsets(text_starts),
    )
    return to_list_array(spans, np.searchsorted(first_words, words.bounds))
