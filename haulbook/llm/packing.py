"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Chunks of equal length are interchangeable, so only the length histogram is collected to the driver
for planning. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.arrays import (
    sizes_to_offsets,
    serialize_token_ids,
    to_list_array,
    concat_ranges,
    records,
)
from haulbook.llm.batches import apply_text_udf
from haulbook.llm.encoding import (
    ENCODING_SLICE_BYTES,
    END_OF_DOCUMENT_ID,
    encode,
    resolve_tokenizer_path,
)
from haulbook.llm.packing_plan import Pattern, plan_sequences
from haulbook.operators.execution import materialize_as_table
from haulbook.operators.ranking import number_within
from haulbook.operators.rows import aliased, project

DEFAULT_SEQUENCE_LENGTH = 1024

_CHUNKS_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def split_into_chunks(
    documents: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer: str | None = None,
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Each chunk has a zero-based ``piece`` index, ``start``, ``length`` and little-endian 32-bit
    token ``ids``. ``end_token_id`` is appended to every document, so null or empty text yields one
    chunk of length 1. Only documents longer than ``capacity`` are split, and only the first chunk
    may be partial. Every row is a separate document, including duplicates and rows with a null id.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def chunk_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encode(texts, tokenizer_path, end_token_id)
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_indices = concat_ranges(0, chunk_counts)
        unused_capacity = np.repeat(
            chunk_counts * capacity - np.diff(offsets), chunk_counts
        )
        starts = np.maximum(chunk_indices * capacity - unused_capacity, 0)
        lengths = (chunk_indices + 1) * capacity - unused_capacity - starts
        serialized_ids = serialize_token_ids(token_ids, sizes_to_offsets(lengths))
        chunks = records(
            piece=chunk_indices.astype(np.int32),
            start=starts,
            length=lengths,
            ids=serialized_ids,
        )
        return to_list_array(chunks, sizes_to_offsets(chunk_counts))

    chunks = apply_text_udf(
        chunk_batch, _CHUNKS_SCHEMA, "text", size=ENCODING_SLICE_BYTES
    )
    return documents.select("doc_id", F.inline(chunks))


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based with no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; other
    columns are preserved. Chunks of equal length are assigned in ``doc_id`` and ``piece`` order,
    regardless of partitioning. Empty input returns no rows.
    """
    row_struct = F.struct(chunks.drop("sequence_id", "offset")["*"]).alias("row")
    materialized = materialize_as_table(
        chunks.select("length", "doc_id", "piece", row_struct)
    )
    length_or_zero = F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    length_counts = dict(materialized.groupBy(length_or_zero).count().collect())
    if 0 in length_counts:
        raise ValueError(
            f"{length_counts[0]} pieces have no length from 1 to {capacity}"
        )
    slots = _build_slots(chunks.sparkSession, plan_sequences(length_counts, capacity))
    ranked = number_within(materialized, ["length"], ["doc_id", "piece"], "rank")
    return project(
        ranked.join(F.broadcast(slots), "length").filter(
            "first_rank <= rank AND rank < end_rank"
        ),
        "row.*",
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        packed_chunks.groupBy("sequence_id").agg(*aliased(parts=sorted_chunks)),
        "sequence_id",
        ids="aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of the chunk rank range assigned to each length in each pattern.

    Each pattern nearly exhausts a chunk length or gap size, so there are only a few rows per length.
    """
    slots = []
    next_rank = defaultdict(int)
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
