"""Fixtures for the sample, edge-case and empty corpora."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return make_corpus(spark, [])
