"""Queries that run each corpus operator on an input folder's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.decontamination import contamination
from haulbook.llm.fingerprints import fingerprint
from haulbook.llm.language import fit_language_model
from haulbook.llm.line_dedup import find_repeated_lines
from haulbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from haulbook.llm.packing import split_into_chunks, pack_chunks
from haulbook.llm.personal_data import fit_personal_data_model
from haulbook.llm.personal_examples import generate_synthetic_examples
from haulbook.llm.personal_spans import KINDS
from haulbook.llm.token_counts import build_length_histogram
from haulbook.llm.token_files import read_token_files, write_token_files
from haulbook.llm.toxicity import fit_toxicity
from haulbook.operators.execution import new_scratch_path
from haulbook.operators.rows import project

# Unrelated texts share many bigrams, so use longer LSH bands than for the default 5-word shingles.
BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2, band_size=7)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and tokens kept per context limit."""
    return build_length_histogram(table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by bigram similarity and flag the one to keep per group."""
    return find_near_duplicate_groups(
        table(spark, folder, "documents"), BIGRAM_SIMILARITY
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matched items."""
    return project(
        contamination(
            table(spark, folder, "documents"), table(spark, folder, "benchmark")
        ),
        *("doc_id", "n_words", "n_hit"),
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(items, ','), 256)",
        contaminated="contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the strict matches."""
    documents = table(spark, folder, "documents")
    model = fit_personal_data_model(generate_synthetic_examples(documents))
    detections = project(documents, "doc_id", found=model.spans("text"))
    strict_spans = "filter(found, span -> span.strict)"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{k}": f"bigint(size(filter({strict_spans}, s -> s.kind = '{k}')))"
        for k in KINDS
    }
    digest = f"sha2({format_spans(strict_spans)}, 256)"
    return project(
        detections, "doc_id", **counts, base_sha256=digest, spans=format_spans("found")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(documents, table(spark, folder, "labels").filter(~held_out))
    scored = project(documents, "doc_id", held_out=held_out, score=model.score("text"))
    return project(scored, "*", predicted="int(score >= 0.5)")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's fingerprint, to store and compare against later versions."""
    return project(
        table(spark, folder, "documents"), "doc_id", fingerprint=fingerprint("text")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1024-token sequences."""
    return build_packing_layout(table(spark, folder, "documents"))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = split_into_chunks(documents)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of them from training."""
    documents = table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(documents.filter(~held_out))
    return project(
        project(documents, "doc_id", held_out=held_out, tagged=model.tag("text")),
        *("doc_id", "held_out"),
        lang_pred="tagged.lang",
        score="tagged.score",
        n_spans="bigint(size(tagged.spans))",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed lines."""
    return project(
        find_repeated_lines(table(spark, folder, "documents")),
        *("doc_id", "n_lines"),
        n_removed="bigint(size(removed_lines))",
        removed_lines="array_join(removed_lines, ',')",
        text="text",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), output_path)
    stored = read_token_files(spark, output_path)
    return project(stored, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null ids are in every fold."""
    return F.expr(f"nvl(crc32(string(doc_id)) % {of} = {fold}, true)")
