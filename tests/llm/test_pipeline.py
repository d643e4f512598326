"""Test the corpus pipeline on synthetic cases, edge-case rows and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from haulbook.llm.queries import table
from haulbook.operators.execution import materialize_as_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_input_tables(documents_df, labels=(), items=()):
        documents_df = documents_df.withColumn("n_chars", F.length("text").cast("long"))
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        benchmark_df = create_dataframe(spark, items, "item_id long, text string")
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_removes_only_expected_documents(spark, folder_of):
    # The toxic examples are synthetic test data.
    texts = {n: generate_text(n, 200) + " idiot" * 5 * (n < 30) for n in range(100)}
    texts[100] = f"{generate_text(100, 200)} idiot, idiot and idiot again, idiot"
    texts[101] = texts[40]
    texts[102] = f"{generate_text(102, 20)}\n{texts[41]}"
    texts[103] = f"{texts[42]} and more"
    texts[104] = f"{generate_text(104, 100)} {generate_text(999, 15)}"
    texts[105] = " ".join(
        word if i % 50 < 49 else "other" for i, word in enumerate(texts[43].split())
    )
    labels = [(n, int(n < 30)) for n in range(100)]
    input_dir = folder_of(
        make_corpus(spark, texts.items()), labels, [(1, generate_text(999, 15))]
    )

    documents_df = source_df = table(spark, input_dir, "documents")
    for (_, stage), removed_ids in zip(
        STAGES, [{*range(30), 100}, {101}, {105}, {104}]
    ):
        input_ids = {row.doc_id for row in documents_df.collect()}
        documents_df = materialize_as_table(stage(spark, documents_df, input_dir))
        assert documents_df.dtypes == source_df.dtypes
        assert sorted(row.doc_id for row in documents_df.collect()) == sorted(
            input_ids - removed_ids
        )
    assert collect_sorted_rows(documents_df.filter("doc_id = 102")) == [
        (102, generate_text(102, 20), 159)
    ]
    assert collect_sorted_rows(documents_df.filter("doc_id = 103")) == [
        (103, "and more", 8)
    ]
    assert collect_sorted_rows(
        run(spark, input_dir).select("doc_id").distinct()
    ) == collect_sorted_rows(documents_df, "doc_id")


def test_edge_case_rows_are_deduplicated_and_packed(spark, folder_of, odd):
    packed_df = run(spark, folder_of(odd, [(1, 0), (None, 1), (2, None)], [(1, None)]))
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS) - 2


def test_empty_tables_produce_no_chunks(spark, folder_of, empty):
    assert collect_sorted_rows(run(spark, folder_of(empty))) == []
