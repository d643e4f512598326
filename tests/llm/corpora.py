"""Synthetic test documents and a reference tokenizer."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulbook.llm.encoding import resolve_tokenizer_path
from tests.support import create_dataframe

CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "label",
        "size",
        "length",
        "start",
        "words",
        "version",
        "turn",
        "row",
        "removed",
    ),
    *(
        "first",
        "position",
        "n_shingles",
        "kept",
        "toxic",
        "features",
        "ids",
        "part",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, per_line: int = 10**9) -> str:
    """Generate text from random words. Different seeds are very unlikely to share a word."""
    rng = Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, generate_text(4, 30_000, per_line=40)),
    (5, "x" * 20_000),
    (6, generate_text(6, 60, per_line=10)),
    (6, generate_text(6, 60, per_line=10)),
    (7, generate_text(7, 9)),
    (7, generate_text(8, 9)),
    (None, generate_text(9, 9)),
    (None, None),
    (-(2**62), "Ünï \U0001f600 中文   a\0b <|endoftext|> it's"),
    (2**62, "1234 !!"),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those created by the operators."""
    return documents_df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@cache
def plain_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text in one tokenizer call."""
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids
