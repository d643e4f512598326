"""Near-duplicate clustering using similarity sketches, LSH banding and exact Jaccard verification.

Documents whose sketches share a band fall into the same bucket. Candidate pairs are never
materialized, regardless of bucket size:

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in later steps.
2. Documents are grouped by the smallest id they share a bucket with. These candidate groups are
   split into blocks of bounded size, and one task finds all links within each block.
3. A bucket is unresolved if its documents neither share a block nor belong to one component. It is
   also split into blocks, and each block pair that could contain a missing link is compared in a
   task. If there would be many pairs, documents with too many unique shingles to reach the
   threshold are pruned first, such as pages that share only a template.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import to_list_array, mix64, records, segment_sums
from haulbook.llm.batches import BYTES_PER_ROW, apply_text_udf, whole_text
from haulbook.llm.components import find_connected_components
from haulbook.llm.similarity import (
    compute_band_hashes,
    compute_shingle_sets,
    compute_sketches,
    find_spanning_links,
)
from haulbook.operators.execution import materialize_as_table, materialize_with_metrics
from haulbook.operators.joins import join_lookups
from haulbook.operators.ranking import top_per_group
from haulbook.operators.rows import aliased, project

# Shuffle partitions are sized for text and would split id-only tables into many small files.
# Write those tables with one task per core or one per this many documents, whichever gives more.
DOCUMENTS_PER_TASK = 100_000

_SHINGLE_SET_KEY = ["n_shingles", "digest", "second_digest"]
_SKETCH_SCHEMA = "n_shingles long, digest long, second_digest long, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Sketches use enough bands of ``band_size`` values that a
    pair exactly at the threshold is missed with probability at most ``miss_probability``. Each
    block holds about ``block_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss_probability: float = 1e-6
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.band_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the sizes must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        band_miss_probability = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. The component id is the smallest id in
    the connected component, and that document is kept. Text that is null or has no words has no
    shingles or links. Rows with a null id are never linked and are kept with a null component.
    Rows with the same id are treated as one document and get the same result. Empty input returns
    no rows.
    """
    sketches, canonical_ids = _cluster_documents(documents, config)
    joined = join_lookups(
        sketches.select("doc_id", "n_shingles"), (canonical_ids, ["doc_id"])
    )
    return project(
        joined,
        "doc_id",
        "n_shingles",
        component_id="nvl(first, doc_id)",
        kept="first IS NULL",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates, preserving all columns and keeping at most one row per non-null id."""
    sketches, canonical_ids = _cluster_documents(documents, config)
    deduplicated = documents.join(
        canonical_ids.select("doc_id"), "doc_id", "left_anti"
    ).to(documents.schema)
    id_counts = sketches.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    if id_counts.filter("count > 1").isEmpty():
        return deduplicated
    rows_with_id = deduplicated.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    unique_rows = top_per_group(
        rows_with_id, ["doc_id"], ["text", F.to_json("row")], 1
    ).select("row.*")
    return unique_rows.union(deduplicated.filter("doc_id IS NULL"))


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all sketches and a mapping from each duplicate to its canonical id (``first``)."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches, metrics = materialize_with_metrics(
        _sketch_documents(texts, config), materialize_as_table, rows="count(*)"
    )
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, metrics["rows"] // DOCUMENTS_PER_TASK)
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    aggregations = aliased(
        other="min(doc_id)", size="min_by(size, doc_id)", buckets="first(buckets)"
    )
    representatives = materialize_as_table(
        valid_sketches.groupBy(*_SHINGLE_SET_KEY)
        .agg(*aggregations)
        .coalesce(n_partitions)
    )
    exact_links = join_lookups(
        valid_sketches.select("doc_id", *_SHINGLE_SET_KEY),
        (representatives.select(*_SHINGLE_SET_KEY, "other"), _SHINGLE_SET_KEY),
    )

    bucket_assignments = project(
        representatives, "size", doc_id="other", bucket="explode(buckets)"
    )
    members = _find_bucket_members(bucket_assignments, n_partitions)
    # Blocks grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    blocks = _assign_candidate_blocks(members, config, n_partitions).hint(
        "shuffle_hash"
    )
    candidates = materialize_as_table(texts.join(blocks, "doc_id").distinct())
    block_links = _find_verified_links(
        project(candidates, "text", "blocks", label="doc_id"), config
    )
    components = find_connected_components(
        block_links.union(exact_links.select("doc_id", "other")), n_partitions
    )

    document_labels = project(candidates, "doc_id", home="blocks[0]").distinct()
    document_labels = document_labels.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    document_labels = project(
        document_labels, "doc_id", "home", label="nvl(other, doc_id)"
    )
    unresolved, max_minority_blocks = _find_unresolved_buckets(
        members, document_labels, config
    )
    if max_minority_blocks > 1:
        eligible_ids = _prune_candidates(
            candidates.join(unresolved, "doc_id", "left_semi"), config
        )
        unresolved, max_minority_blocks = _find_unresolved_buckets(
            unresolved.join(eligible_ids, "doc_id"), document_labels, config
        )
    if max_minority_blocks:
        block_pairs = _meetings(unresolved).join(
            candidates.select("doc_id", "text"), "doc_id"
        )
        components = find_connected_components(
            components.union(_find_verified_links(block_pairs, config)), n_partitions
        )
    return sketches, project(components, doc_id="node", first="other")


def _sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, config.shingle_words)
        buckets = compute_band_hashes(
            compute_sketches(shingles, offsets, config.bands * config.band_size),
            config.bands,
        )
        mixed_hashes = mix64(shingles)
        return records(
            n_shingles=np.diff(offsets),
            digest=segment_sums(mixed_hashes, offsets).view(np.int64),
            second_digest=segment_sums(mix64(mixed_hashes), offsets).view(np.int64),
            buckets=to_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * config.bands
            ),
        )

    size_expr = f"bigint(octet_length(text)) + {BYTES_PER_ROW}"
    sketches = project(
        texts,
        "doc_id",
        size=size_expr,
        sketch=apply_text_udf(sketch_batch, _SKETCH_SCHEMA, "text"),
    )
    return sketches.select("doc_id", "size", "sketch.*")


def _find_bucket_members(bucket_assignments: DataFrame, n_partitions: int) -> DataFrame:
    """Return members of multi-document buckets, with each bucket's smallest id as ``leader``."""
    buckets = bucket_assignments.groupBy("bucket").agg(
        *aliased(leader="min(doc_id)", members="count(*)")
    )
    shared_buckets = materialize_as_table(
        buckets.filter("members > 1").drop("members").coalesce(n_partitions)
    )
    # Use a plain join to a materialized table so that AQE can split skewed buckets.
    return materialize_as_table(
        bucket_assignments.join(shared_buckets.hint("shuffle_hash"), "bucket")
    )


def _block_count(size: str, count: str, config: SimilarityConfig) -> str:
    return f"least({count}, ceil(({size}) / {config.block_bytes}))"


def _assign_candidate_blocks(
    members: DataFrame, config: SimilarityConfig, n_partitions: int
) -> DataFrame:
    """Assign candidates to ``blocks``, up to two each in large groups so that blocks overlap."""
    candidate_groups = members.groupBy("doc_id").agg(
        *aliased(family="min(leader)", size="max(size)")
    )
    candidate_groups = materialize_as_table(candidate_groups.coalesce(n_partitions))
    block_counts = candidate_groups.groupBy("family").agg(
        *aliased(n=_block_count("sum(size)", "count(*)", config))
    )
    block_exprs = (
        f"xxhash64(family, pmod(xxhash64(doc_id, {seed}), nvl(n, 1)))"
        for seed in (0, 1)
    )
    joined = join_lookups(candidate_groups, (block_counts.filter("n > 1"), ["family"]))
    return project(
        joined, "doc_id", blocks=f"array_distinct(array({', '.join(block_exprs)}))"
    )


def _find_unresolved_buckets(
    members: DataFrame, document_labels: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the members of unresolved buckets and the maximum minority block count per bucket.

    Each member carries its current component ``label``. A bucket has ``mains`` blocks for its
    largest component, labelled ``main``, and ``strays`` minority blocks for all other components.
    Buckets with the same members have the same membership hash, ``crowd``.
    """
    members = members.select("bucket", "doc_id", "size")
    labelled_members = members.join(document_labels, "doc_id")
    component_stats = labelled_members.groupBy("bucket", "label").agg(
        *aliased(size="sum(size)", n="count(*)", low="min(home)", high="max(home)"),
        *aliased(crowd="bit_xor(xxhash64(doc_id, size))"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        *aliased(largest="max(struct(size, n, label))", size="sum(size)", n="sum(n)"),
        *aliased(
            crowd="bit_xor(crowd)", is_open="count(*) > 1 AND min(low) != max(high)"
        ),
    )
    block_plans = project(
        bucket_stats.filter("is_open"),
        "bucket",
        "crowd",
        main="largest.label",
        mains=_block_count("largest.size", "largest.n", config),
        strays=_block_count("size - largest.size", "n - largest.n", config),
    )
    unresolved = (
        join_lookups(members, (block_plans, ["bucket"]))
        .dropna()
        .join(document_labels, "doc_id")
    )
    materialized, metrics = materialize_with_metrics(
        unresolved, materialize_as_table, most="nvl(max(strays), 0)"
    )
    return materialized, metrics["most"]


def _prune_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ids that share enough shingles with other candidates to reach the threshold."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(*compute_shingle_sets(texts, config.shingle_words))

    texts = project(candidates, "doc_id", "text", text_id="xxhash64(doc_id, text)")
    shingle_sets = project(
        texts, "text_id", shingles=apply_text_udf(shingle_batch, "array<long>", "text")
    )
    exploded_shingles = project(
        shingle_sets, "text_id", n="size(shingles)", shingle="explode_outer(shingles)"
    )
    aggregations = aliased(holders="count(*)", text_id="min(text_id)", n="min(n)")
    unique_counts = (
        exploded_shingles.groupBy("shingle")
        .agg(*aggregations)
        .filter("holders = 1")
        .groupBy("text_id", "n")
        .count()
    )
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    below_threshold = unique_counts.filter(
        f"(n - count) * {denominator}L < n * {numerator}L"
    )
    return (
        texts.join(below_threshold, "text_id", "left_anti").select("doc_id").distinct()
    )


def _meetings(unsettled: DataFrame) -> DataFrame:
    """Assign documents to block pairs (``blocks``), skipping pairs within the largest component."""
    block_pairs = project(
        unsettled,
        *("doc_id", "label", "crowd"),
        own="IF(label = main, strays + pmod(hash(doc_id), mains), pmod(hash(doc_id), strays))",
        partner="explode(sequence(0, strays - 1 + IF(label = main, 0, mains)))",
    )
    pair_ids = (
        "collect_set(xxhash64(crowd, least(own, partner), greatest(own, partner)))"
    )
    return (
        block_pairs.filter("own != partner")
        .groupBy("doc_id", "label")
        .agg(*aliased(blocks=pair_ids))
    )


def _find_verified_links(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link the labels of similar texts using exact Jaccard similarity within each block."""
    threshold = config.exact_threshold

    def find_block_links(block: pa.Table) -> pa.Table:
        shingles, offsets = compute_shingle_sets(
            block["text"].combine_chunks(), config.shingle_words
        )
        links = list(
            find_spanning_links(shingles, offsets, block["label"].to_numpy(), threshold)
        )
        sources, targets = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"node": sources, "other": targets})

    block_rows = project(
        rows, "label", text=whole_text("text"), block="explode(blocks)"
    )
    return block_rows.groupBy("block").applyInArrow(
        find_block_links, "node long, other long"
    )
