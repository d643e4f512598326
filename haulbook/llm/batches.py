"""Run vectorized text functions as Arrow UDFs over size-bounded slices of each batch."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.execution import scratch_path
from haulbook.sources.files import write_bytes

# Keep slices small: intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2 << 20
BYTES_PER_ROW = 512


def whole_text(text: Column | str) -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to text columns sanitized by ``whole_text``."""

    def process_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(arrays, size):
                yield func(*(array[row_slice] for array in arrays))

    distribute_library(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(*map(whole_text, texts))


def iter_batch_slices(
    texts: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``size`` bytes of text, never splitting a text."""
    row_bytes = sum(
        pc.binary_length(array).to_numpy().astype(np.int64) for array in texts
    )
    slice_ids = np.cumsum(row_bytes + BYTES_PER_ROW) // size
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(row_bytes)]
    return map(slice, offsets, offsets[1:])


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors by distributing it through shared storage."""
    _add_py_file_once(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _add_py_file_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive was submitted with the job, so executors already have it.
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    with scratch_path(spark, f"library-{application_id}", ".zip") as path:
        write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
