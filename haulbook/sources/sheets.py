"""Reader for spreadsheets exported as CSV, with per-file header detection."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values
from haulbook.operators.execution import materialize_as_table, materialize_with_metrics
from haulbook.operators.joins import join_lookups
from haulbook.operators.ranking import number_rows, top_per_group
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import first_per_key, project
from haulbook.sources import files
from haulbook.sources.headers import Field, Layout, SourceError, folded_letters
from haulbook.sources.layouts import ROW_NO
from haulbook.sources.store import empty_table

log = logging.getLogger(__name__)

_ROWS_PER_FILE_BITS = 33

# Drop trailing empty header cells and name the remaining empty ones by position ('column N').
_HEADER_NAMES_SQL = """transform(
    slice(cells, 1, array_max(transform(cells, (cell, n) -> IF(cell != '', n + 1, 0)))),
    (cell, n) -> IF(cell != '', cell, 'column ' || (n + 1)))"""

# The CSV reader infers the line separator from a file's first line break. If that is a bare LF
# inside a header cell, the CR of each CRLF line ending is left in the last column.
_TRAILING_CR_INDEX_SQL = (
    r"array_position(transform(cells, cell -> endswith(cell, '\r')), true) - 1"
)
_STRIP_TRAILING_CR_SQL = r"""IF(return_at < 0, cells, transform(cells, (cell, n) ->
    IF(n = return_at, nullif(trim(TRAILING '\r' FROM cell), ''), cell)))"""

# Spreadsheets in a Brazilian locale export semicolons, since the comma is their decimal mark.
SEPARATORS = (",", ";", "\t")
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sheets(
    spark: SparkSession, path: str, layout: Layout, separator: str | None = None
) -> DataFrame:
    """Read the data rows of every CSV file under ``path``, adding ``file`` and ``cells`` columns.

    Files may differ in separator, column count, column order and header spelling. Files with only
    blank cells are skipped. Empty cells become null, and cells may contain quotes, separators and
    line breaks. Files are parsed in parallel, and their columns are resolved in Spark.
    """
    if not files.has_data(spark, path):
        return _handle_missing_sheets(spark, path, layout)
    dialects, metrics = materialize_with_metrics(
        _detect_dialects(spark, path, layout, [separator] if separator else SEPARATORS),
        materialize_as_table,
        separators="collect_set(separator)",
        width="nvl(max(width), 1)",
    )
    separators = metrics["separators"] or SEPARATORS[:1]
    width = 0
    required_width = metrics["width"]
    # Line-based detection undercounts columns if a header cell contains a line break, so re-read
    # with a wider schema until all columns fit.
    while width < required_width:
        width = required_width
        records = materialize_as_table(
            _read_mixed_dialects(spark, path, dialects, separators, width)
        )
        candidates, metrics = materialize_with_metrics(
            _header_candidates(
                records.filter("exists(cells, cell -> trim(cell) != '')"), layout
            ),
            width="max(width)",
        )
        if metrics["width"] is None:
            return _handle_missing_sheets(spark, path, layout)
        required_width = metrics["width"]
    headers = _resolve_field_positions(
        _select_headers(candidates, layout, "line"), layout
    )
    data_rows = join_lookups(records, (headers, ["file"])).filter("line > header_line")
    data_rows = data_rows.withColumn("cells", F.expr(_STRIP_TRAILING_CR_SQL))
    return project(
        data_rows,
        "file",
        "cells",
        **{field.name: _extract_field(field) for field in layout.fields},
    )


def handle_missing_source(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Return an empty DataFrame for a missing or empty source, or raise if it is required."""
    if not layout.may_be_absent:
        raise SourceError(f"{layout.name}: missing input {path}")
    log.warning("%s: the sheet is missing or empty, so it has no rows", layout.name)
    return empty_table(spark, layout.schema)


def cast_to_field_type(field: Field, expr: str) -> Column:
    """Cast a string SQL expression to the field's type, returning null for invalid values."""
    if field.type == "string":
        return F.expr(expr)
    if field.type == "double":
        return cells.number(expr).cast("double")
    # IDs may be longer than any amount, so plain integers bypass the number parser's size limit.
    integer_value = F.expr(
        rf"IF({expr} RLIKE r'\A-?[0-9]+\z', try_cast({expr} AS BIGINT), NULL)"
    )
    return F.coalesce(integer_value, cells.code(expr)).try_cast(field.type)


def warn_missing_columns(layout: Layout, positions: Mapping[str, int | None]) -> None:
    """Log a warning with the default value used for each missing optional column."""
    for field in layout.fields:
        if positions[field.name] is None and field != ROW_NO:
            default = field.default or "an empty cell"
            log.warning(
                "%s: no column %s; assuming %s per row",
                layout.name,
                field.name,
                default,
            )


def _handle_missing_sheets(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    return project(
        handle_missing_source(spark, path, layout), "*", file="''", cells="array('')"
    )


def _header_candidates(lines: DataFrame, layout: Layout) -> DataFrame:
    return top_per_group(lines, ["file"], ["line"], layout.title_lines + 1)


def _select_headers(
    candidates: DataFrame, layout: Layout, tiebreakers: str
) -> DataFrame:
    """Select each file's header: the candidate row whose ``cells`` match the most fields.

    A fixed offset based on the title line count would not work, because blank lines are skipped.
    """

    def normalize(header: Column) -> Column:
        chars = F.regexp_extract_all(header, F.lit(r"[\p{Alnum}\P{ASCII}]"), 0)
        ascii_chars = F.transform(
            chars, lambda char: map_values(char, folded_letters(), F.lit(""))
        )
        return F.concat_ws("", ascii_chars)

    aliases = F.lit(
        [alias for field in layout.fields for alias in layout.spellings(field)]
    )
    with_header = candidates.withColumn("header", F.expr(_HEADER_NAMES_SQL))
    normalized = with_header.withColumn("folded", F.transform("header", normalize))
    scored = normalized.withColumn(
        "named", F.size(F.array_intersect("folded", aliases))
    )
    return first_per_key(scored, ["file"], order=f"struct(-named, {tiebreakers})")


def _detect_dialects(
    spark: SparkSession, path: str, layout: Layout, separators: Sequence[str]
) -> DataFrame:
    """Detect each file's ``separator`` and ``width`` from the split matching the most fields."""
    text = spark.read.text(path, recursiveFileLookup=True).filter(
        r"value RLIKE r'[^,;\s\uFEFF]'"
    )
    line_order = "struct(_metadata.file_block_start, monotonically_increasing_id())"
    lines = project(text, "value", file="_metadata.file_path", line=line_order)
    candidates = _header_candidates(lines, layout).withColumn(
        "separator", F.explode(F.lit(list(separators)))
    )
    split_lines = project(
        candidates, "*", cells="split(value, separator)", width="size(cells)"
    )
    return _select_headers(split_lines, layout, "-width, line, separator").select(
        "file", "separator", "width"
    )


def _read_mixed_dialects(
    spark: SparkSession,
    path: str,
    dialects: DataFrame,
    separators: Sequence[str],
    width: int,
) -> DataFrame:
    """Read all files once per separator, keeping the rows parsed with each file's detected one.

    The CSV reader supports only one separator per read.
    """
    records = union_by_name(
        _read_records(spark, path, separator, width) for separator in separators
    )
    if len(separators) > 1:
        file_separators = project(dialects, "file", own_separator="separator")
        records = join_lookups(records, (file_separators, ["file"])).filter(
            "separator = own_separator"
        )
    return records.select("file", "line", "cells", "width")


def _read_records(
    spark: SparkSession, path: str, separator: str, width: int
) -> DataFrame:
    """Read the first ``width`` cells of each record, with an upper bound on its full width.

    Files are not split in multiLine mode, so ``line`` preserves the record order within a file.
    """
    columns = [f"cell_{n}" for n in range(width)]
    reader = spark.read.options(sep=separator, multiLine=True, recursiveFileLookup=True)
    reader = reader.options(columnNameOfCorruptRecord="uneven", **CSV_DIALECT)
    return project(
        reader.csv(path, ", ".join(f"{name} string" for name in (*columns, "uneven"))),
        file="_metadata.file_path",
        line="monotonically_increasing_id()",
        cells=f"array({', '.join(columns)})",
        separator=F.lit(separator),
        width=F.coalesce(F.regexp_count("uneven", F.lit(separator)) + 1, F.lit(width)),
    )


def _resolve_field_positions(headers: DataFrame, layout: Layout) -> DataFrame:
    """Return each file's ``header_line`` and field positions, mirroring ``Layout.locate``."""

    def build_position_expr(field: Field) -> str:
        aliases = layout.spellings(field)
        match_exprs = [f"array_position(folded, '{alias}')" for alias in aliases]
        if layout.by_prefix:
            prefix_matches = (
                f"transform(folded, header -> header RLIKE '^({'|'.join(aliases)})')"
            )
            match_exprs.append(f"array_position({prefix_matches}, true)")
        return f"int(coalesce({', '.join(f'nullif({expr}, 0)' for expr in match_exprs)}) - 1)"

    position_exprs = {
        f"at_{field.name}": build_position_expr(field) for field in layout.fields
    }
    position_exprs["return_at"] = _TRAILING_CR_INDEX_SQL
    required = ", ".join(
        f"at_{field.name}" for field in layout.fields if not field.optional
    )
    positions, metrics = materialize_with_metrics(
        project(headers, "file", "header", header_line="line", **position_exprs),
        materialize_as_table,
        lacking=f"min(IF(exists(array({required}), at -> at IS NULL), header, NULL))",
        **{
            f.name: f"IF(every(at_{f.name} IS NOT NULL), 0, NULL)"
            for f in layout.fields
        },
    )
    if metrics["lacking"]:
        layout.locate(metrics["lacking"])
    warn_missing_columns(layout, metrics)
    if ROW_NO in layout.fields:
        return materialize_as_table(
            number_rows(positions.drop("header"), ["file"], "file_no")
        )
    return positions.drop("header")


def _extract_field(field: Field) -> Column:
    """Extract a field from ``cells`` using the position resolved for the row's file."""
    if field == ROW_NO:
        fallback = F.expr(
            f"shiftleft(file_no, {_ROWS_PER_FILE_BITS}) + line - header_line"
        )
    else:
        fallback = F.lit(field.default).cast(field.type)
    value = cast_to_field_type(field, f"get(cells, at_{field.name})")
    return F.when(F.isnotnull(f"at_{field.name}"), value).otherwise(fallback)
