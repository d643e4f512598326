"""Store a corpus's token ids as grammar-compressed shards with random access by document.

A folder contains two Parquet tables. ``shards`` has one row per shard, with its document ids,
document sizes and grammar arrays. Each array is serialized as a one-byte element width followed by
its elements as unsigned little-endian integers. ``parts`` holds the starting token offset of each
sorted partition of the corpus, and is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.arrays import sizes_to_offsets, serialize_token_ids, to_list_array
from haulbook.llm.batches import distribute_library, iter_batch_slices, whole_text
from haulbook.llm.encoding import (
    ENCODING_SLICE_BYTES,
    END_OF_DOCUMENT_ID,
    encode,
    resolve_tokenizer_path,
)
from haulbook.llm.grammar import Grammar, compress
from haulbook.operators.execution import get_shuffle_partitions
from haulbook.operators.rows import aliased, project

_ARRAYS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, sizes array<long>, "
    + ", ".join(f"{name} binary" for name in _ARRAYS)
)
_STORED_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, part int, first_id long, last_id long"

# Each row holds an entire shard, so have the Parquet writer check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    eod_token_id: int = END_OF_DOCUMENT_ID,
    shard_bytes: int = ENCODING_SLICE_BYTES,
) -> None:
    """Tokenize the documents and write them as shards to a new folder, in ascending id order.

    Each shard holds whole documents totalling about ``shard_bytes`` of text. Every document ends
    with ``eod_token_id``, which is the only token for null or empty text. All rows are written:
    null ids sort first, and duplicate ids are ordered by text hash. Empty input produces files with
    no documents.
    """
    spark = documents.sparkSession
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            for row_slice in iter_batch_slices([batch["text"]], shard_bytes):
                token_ids, offsets = encode(
                    batch["text"][row_slice], tokenizer_path, eod_token_id
                )
                grammar, list_offsets = compress(token_ids), np.array(
                    [0, len(offsets) - 1]
                )
                shard = {"start_in_part": [shard_offset], "n_tokens": [len(token_ids)]}
                shard["doc_ids"] = to_list_array(
                    batch["doc_id"][row_slice], list_offsets
                )
                shard["sizes"] = to_list_array(np.diff(offsets), list_offsets)
                yield pa.record_batch(
                    shard
                    | {name: [_to_bytes(getattr(grammar, name))] for name in _ARRAYS}
                )
                shard_offset += len(token_ids)

    distribute_library(spark)
    texts = project(documents, doc_id="bigint(doc_id)", text="text")
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", F.xxhash64("text")
    )
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = ordered.withColumn("text", whole_text("text")).mapInArrow(
        encode_partition, _SHARD_SCHEMA
    )
    id_range_cols = {"first_id": "array_min(doc_ids)", "last_id": "array_max(doc_ids)"}
    shards = project(encoded, "*", part="spark_partition_id()", **id_range_cols)
    shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/shards")

    partitions = (
        _read_shards(spark, folder).groupBy("part").agg(*aliased(size="sum(n_tokens)"))
    )
    partitions = project(
        partitions, "part", part_start="sum(size) OVER (ORDER BY part) - size"
    )
    partitions.write.parquet(f"{folder}/parts")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and 32-bit ``ids``.

    ``between`` restricts the read to an inclusive range of document ids. Shards outside the range
    are pruned using their statistics, and only the required symbols of each shard are expanded.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield _decode_shard(shard, between)

    distribute_library(spark)
    shards = _read_shards(spark, folder)
    if between:
        shards = shards.filter(
            (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
        )
    # Small enough to broadcast: there is one row per task that wrote the files.
    partitions = F.broadcast(
        spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    )
    shards_with_offsets = project(
        shards.join(partitions, "part"),
        "doc_ids",
        "sizes",
        *_ARRAYS,
        start="part_start + start_in_part",
    )
    return shards_with_offsets.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _decode_shard(
    shard: pa.StructScalar, between: tuple[int, int] | None
) -> pa.RecordBatch:
    doc_ids = shard["doc_ids"].values
    offsets = sizes_to_offsets(shard["sizes"].values.to_numpy())
    if between:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
        end = max(
            start,
            doc_ids.null_count + np.searchsorted(non_null_ids, between[1], "right"),
        )
        doc_ids = doc_ids[start:end]
        offsets = offsets[start : end + 1]
    grammar = Grammar(*(_from_bytes(shard[name].as_buffer()) for name in _ARRAYS))
    token_ids = grammar.expand(offsets[0], offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": shard["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": serialize_token_ids(token_ids, offsets - offsets[0]),
        }
    )


def _to_bytes(values: np.ndarray) -> bytes:
    byte_width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([byte_width]) + values.astype(f"<u{byte_width}").tobytes()


def _from_bytes(buffer: pa.Buffer) -> np.ndarray:
    return np.frombuffer(buffer, f"<u{buffer[0]}", offset=1).copy()
