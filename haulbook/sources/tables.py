"""Reader for the source tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.rows import project
from haulbook.sources import files, sheets
from haulbook.sources.headers import Field, Layout, MissingColumnsError
from haulbook.sources.layouts import ROW_NO


def read_table(
    spark: SparkSession, input_dir: str, layout: Layout, with_original: bool = False
) -> DataFrame:
    """Read ``<table>.parquet``, falling back to ``<table>.csv``. Each may be a file or directory.

    The result matches the layout's schema exactly. Raises ``SourceError`` if a required input or
    column is missing. ``with_original`` adds an ``original`` struct containing the raw Parquet row,
    or the file path and cells of a CSV row.
    """
    base_path = f"{input_dir}/{layout.name}"
    if files.has_data(spark, f"{base_path}.parquet"):
        parquet_df = spark.read.parquet(f"{base_path}.parquet")
        try:
            return conform_to_layout(parquet_df, layout, with_original)
        except MissingColumnsError:
            if not (layout.may_be_absent and parquet_df.isEmpty()):
                raise
    elif files.has_data(spark, f"{base_path}.csv"):
        csv_df = sheets.read_sheets(spark, f"{base_path}.csv", layout)
        original = {"original": F.struct("file", "cells")} if with_original else {}
        return csv_df.withColumns(original).drop("file", "cells")
    return conform_to_layout(
        sheets.handle_missing_source(spark, f"{base_path}.parquet", layout),
        layout,
        with_original,
    )


def conform_to_layout(
    df: DataFrame, layout: Layout, with_original: bool = False
) -> DataFrame:
    """Rename and cast columns to match the layout's schema, or raise ``MissingColumnsError``."""
    original = {"original": "struct(*)"} if with_original else {}
    if (
        df.dtypes == [(field.name, field.type) for field in layout.fields]
        and not original
    ):
        return df
    positions = layout.locate(df.columns)
    if ROW_NO in layout.fields and positions[ROW_NO.name] is None:
        raise MissingColumnsError(layout.name, [ROW_NO.name], df.columns)
    sheets.warn_missing_columns(layout, positions)
    columns = {
        field.name: _conform_column(df, field, positions[field.name])
        for field in layout.fields
    }
    return project(df, **columns, **original)


def _conform_column(df: DataFrame, field: Field, position: int | None) -> Column | str:
    if position is None:
        return F.lit(field.default).cast(field.type)
    name, source_type = df.dtypes[position]
    quoted_name = "`" + name.replace("`", "``") + "`"
    if source_type == field.type:
        return quoted_name
    if source_type == "string":
        return sheets.cast_to_field_type(field, quoted_name)
    return f"try_cast({quoted_name} AS {field.type})"
