"""Corpus-wide line and passage deduplication using winnowing fingerprints.

A window is the shortest run starting at a given line that meets the length threshold. Its minimum
line hash is a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so two copies of a
qualifying run always share one. Positions of repeated fingerprints become seeds, which are extended
left and right. Matching runs are joined to their first occurrence rather than pairwise, which keeps
the cost linear for boilerplate lines. Overlapping matches combine to cover the longest runs.
A line below the length threshold is still deduplicated if it is frequent in the corpus.
Passages that start or end mid-line are detected similarly at the word level, in ``passages``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.passages import (
    DOCUMENT_KEY,
    prepare_shuffle_hash_lookup,
    find_repeated_passages,
    remove_passages,
)
from haulbook.operators.execution import materialize_as_table, releasing_shuffles
from haulbook.operators.rows import aliased, project, with_computed_once

_RUN_KEY = ["run_hash", "run_check"]
_MAX_SORT_ORDER = 2**63 - 1


@dataclass(frozen=True)
class LineDedupConfig:
    """Length and frequency thresholds for treating repeated text as a duplicate.

    Repeated text qualifies if it is a run of whole lines with at least ``min_lines`` lines or
    ``min_line_words`` words, a passage of at least ``min_words`` words regardless of line
    boundaries, or a line that occurs at least ``min_copies`` times.
    """

    min_lines: int = 3
    min_words: int = 50
    min_line_words: int = 8
    min_copies: int = 10

    def __post_init__(self) -> None:
        if min(self.min_lines, self.run_words, self.min_copies) < 1:
            raise ValueError("a run needs at least one line, one word and one copy")

    @property
    def run_words(self) -> int:
        """The effective word count threshold for a run of whole lines."""
        return min(self.min_words, self.min_line_words)

    def is_met_by(self, run_expr: str) -> str:
        """Return a SQL predicate for whether an array of lines meets the length threshold."""
        n_words = f"aggregate({run_expr}.n_words, 0, (total, n) -> total + n)"
        return (
            f"(size({run_expr}) >= {self.min_lines} OR {n_words} >= {self.run_words})"
        )


def find_repeated_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, zero-based ``removed_lines`` and cleaned ``text``.

    Lines are split on line feeds and trimmed before comparison. Blank lines are kept and do not
    break a run. Words are split on ASCII whitespace and compared verbatim. A line counts as removed
    only if all its words are removed; otherwise it keeps the remaining words.

    The first occurrence is kept, ordered by id and then by position in the text. Null ids sort
    last, and ties are broken by a hash of the text. Rows with the same id and text are treated as
    one document and get the same result. Null text has no lines and stays null. Empty input
    returns no rows.
    """
    texts = documents.select("doc_id", "text")
    joined, removed_lines, cleaned_text = _join_removals(texts, config)
    return joined.select(
        "doc_id",
        F.expr("IF(text != '', bigint(size(split(text, '\\n'))), 0)").alias("n_lines"),
        F.coalesce(removed_lines, F.array()).alias("removed_lines"),
        cleaned_text.alias("text"),
    )


def drop_repeated_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate text and drop documents that become blank, preserving all columns."""
    joined, removed_lines, cleaned_text = _join_removals(documents, config)
    row = F.struct(documents["*"]).withField("text", cleaned_text)
    deduplicated = joined.select(
        F.inline(F.array(F.struct(*aliased(row=row, intact=removed_lines.isNull()))))
    )
    return deduplicated.filter(r"intact OR row.text RLIKE '\\S'").select("row.*")


def _build_document_keys(documents: DataFrame) -> dict[str, Column]:
    sort_order = F.coalesce(documents["doc_id"].cast("long"), F.lit(_MAX_SORT_ORDER))
    return {"turn": sort_order, "version": F.xxhash64(documents["text"])}


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(document: Column) -> Column:
        lines = document["lines"]
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), document["removed"]
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    split_once = F.array(
        F.struct(*aliased(lines=F.split(text, "\n"), removed=removed_lines))
    )
    return F.when(removed_lines.isNull(), text).otherwise(
        F.transform(split_once, join_remaining_lines)[0]
    )


def _join_removals(
    documents: DataFrame, config: LineDedupConfig
) -> tuple[DataFrame, Column, Column]:
    """Return documents joined to removals, removed lines (null if unchanged) and cleaned text."""
    join_keys = _build_document_keys(documents)
    text = documents["text"]
    with releasing_shuffles(documents.sparkSession):
        duplicate_lines = _find_duplicate_line_numbers(documents, config)
        duplicate_passages = find_repeated_passages(
            project(documents, **join_keys, text=text), config.min_words
        )
        removals = prepare_shuffle_hash_lookup(
            duplicate_lines.join(duplicate_passages, DOCUMENT_KEY, "full")
        )
    joined = documents.join(
        removals, [key == removals[name] for name, key in join_keys.items()], "left"
    )
    passage_result = remove_passages(text, removals["passages"], config.min_words)
    merged_lines = F.sort_array(
        F.array_union(removals["removed"], passage_result["emptied"])
    )
    removed_lines = F.coalesce(
        merged_lines, removals["removed"], passage_result["emptied"]
    )
    return (
        joined,
        removed_lines,
        _remove_lines(
            F.coalesce(passage_result["text"].cast("string"), text), removed_lines
        ),
    )


def _find_duplicate_line_numbers(
    documents: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the ``removed`` line numbers for each document that contains duplicate lines."""
    hashed_documents = materialize_as_table(_hash_lines(documents, config))
    fingerprints = materialize_as_table(_winnow_fingerprints(hashed_documents, config))
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    seeds = fingerprints.join(
        prepare_shuffle_hash_lookup(shared_fingerprints), "fingerprint", "left_semi"
    )
    runs = materialize_as_table(
        _extend_seeds(seeds, config).unionByName(
            _find_boilerplate(hashed_documents, config)
        )
    )
    first_occurrences = runs.groupBy(*_RUN_KEY).agg(
        *aliased(earliest="min(place)", copies="count(*)")
    )
    first_occurrences = prepare_shuffle_hash_lookup(
        first_occurrences.filter("copies > 1").drop("copies")
    )
    duplicate_runs = runs.join(first_occurrences, _RUN_KEY).filter("place > earliest")
    duplicate_lines = project(
        duplicate_runs, "place.turn", "place.version", number="explode(numbers)"
    )
    return duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
        *aliased(removed="sort_array(collect_set(number))")
    )


def _hash_lines(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Hash each document's non-blank ``lines``. Word counts are capped at ``config.run_words``."""
    trimmed_lines = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"
    line_structs = rf"""transform({trimmed_lines}, (line, number) -> named_struct(
        'hash', xxhash64(line), 'check', hash(line), 'number', number,
        'n_words', IF(line = '', 0, size(split(line, '[ \t\r]+', {config.run_words})))))"""
    hashed_documents = with_computed_once(
        documents.select("doc_id", "text"),
        **_build_document_keys(documents),
        lines=F.expr(f"filter({line_structs}, line -> line.n_words > 0)"),
    )
    return hashed_documents.select(*DOCUMENT_KEY, "lines")


def _find_boilerplate(
    hashed_documents: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return each occurrence of a short, frequent line as a single-line run."""
    lines = project(hashed_documents, *DOCUMENT_KEY, line="explode(lines)")
    short_lines = project(
        lines.filter(f"line.n_words < {config.run_words}"),
        *DOCUMENT_KEY,
        run="array(line)",
    )
    runs = materialize_as_table(_hash_and_locate_runs(short_lines))
    counts = runs.groupBy(*_RUN_KEY).agg(*aliased(copies="count(DISTINCT place)"))
    return runs.join(
        prepare_shuffle_hash_lookup(counts.filter(f"copies >= {config.min_copies}")),
        _RUN_KEY,
        "left_semi",
    )


def _winnow_fingerprints(
    hashed_documents: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Select each window's minimum hash, with the nearby lines a run can span as ``context``."""
    runs = f"transform(sequence(1, {config.min_lines}), length -> slice(lines, start + 1, length))"
    window = f"get(filter({runs}, run -> {config.is_met_by('run')}), 0)"
    min_hash_index = f"array_min(transform({window}, (line, n) -> struct(line.hash, start + n AS at))).at"
    selected_indices = f"array_compact(array_distinct(transform(lines, (first, start) -> {min_hash_index})))"
    lines_before = f"least(at, {config.min_lines - 1})"
    fingerprints = f"""transform({selected_indices}, at -> named_struct(
        'fingerprint', lines[at].hash, 'before', {lines_before},
        'context', slice(lines, at - {lines_before} + 1, {lines_before} + {config.min_lines})))"""
    return hashed_documents.selectExpr(*DOCUMENT_KEY, f"inline({fingerprints})")


def _extend_seeds(seeds: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Extend each seed left and right into all qualifying runs of at most ``min_lines`` lines."""
    lengths = f"sequence(before - start + 1, least({config.min_lines}, size(context) - start))"
    runs_from_start = (
        f"transform({lengths}, length -> slice(context, start + 1, length))"
    )
    runs = f"flatten(transform(sequence(0, before), start -> {runs_from_start}))"
    extended = project(
        seeds,
        *DOCUMENT_KEY,
        run=f"explode(filter({runs}, run -> {config.is_met_by('run')}))",
    )
    return _hash_and_locate_runs(extended)


def _hash_and_locate_runs(runs: DataFrame) -> DataFrame:
    return project(
        runs,
        run_hash="xxhash64(run.hash)",
        run_check="hash(run.check)",
        place="struct(turn, version, run[0].number AS number)",
        numbers="run.number",
    )
