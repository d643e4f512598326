"""Generate training data by injecting synthetic PII into corpus text, for teams without labels.

All names, addresses and numbers are randomly generated. Hard negatives such as dates, versions and
order numbers are injected into the same passages without annotation.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import apply_text_udf
from haulbook.llm.personal_spans import CUES, KINDS, NEGATIVE_CUES, passes_luhn
from haulbook.operators.rows import project

# Placeholders: # = digit, N = nonzero digit, B = 0-255, H = hex group, W = word, T = top-level
# domain, Y = year, M = month. A card's last digit is then replaced with its Luhn check digit.
FORMATS = {
    "email": (
        *("W@W.T", "W.W##@W.W.T", "WéW@W.T", "W @ W.T", "W[at]W.T", "W(at)W(dot)T"),
        *("W [at] W [dot] T", "W at W dot T", "W dot W at W dot T", "W.W (at) W.T"),
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "H:H:H:H:H:H:H:H",
        "2###:H::H:H",
        "fe80::H:H:H",
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "4### #### #### ####",
            "5###-####-####-####",
        ),
        *("37## ###### #####", "4###.####.####.####", "6011  ####  ####  ####"),
        "4#.##.##.##.##.##.##.##",
    ),
    "phone": (
        *("+N (N##) N##-####", "+N# N## ### ####", "+N#N########", "+N# N ## ## ## ##"),
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "(N#) 9####-####",
        ),
        *("0N# #### ####", "0N ## ## ## ##", "0N##/#######", "00N# N## #######"),
    ),
}

# These formats count as PII only when preceded by a cue word.
CUE_DEPENDENT_FORMATS = {
    "phone": (
        "N#########",
        "N##-####",
        "N## ### ###",
        "N## ### ####",
        "N # # # # # # # # #",
    )
}

HARD_NEGATIVE_FORMATS = (
    *("Y-M-M", "M/M/Y", "M.M.Y", "Y-M-M M:M:M", "M:M:M", "Y-Y", "Y Y Y", "(Y) N##-N##"),
    *(
        "N.#.#.#.#",
        "N.##.9##.N##",
        "9##.B.B.B",
        "N.###.###.###,##",
        "N ### ###",
        "N#.######",
    ),
    *(
        "978-#-####-####-#",
        "N######",
        "N#######",
        "N#########",
        "N############",
        "N####-####",
    ),
    *(
        "N###############",
        "N# N# N# N# N# N# N# N#",
        "N## N## N## N## N##",
        "N # # # # # # # #",
    ),
    *(
        "HHN######HH",
        "HN#########H",
        "W at W.W",
        "W at W.T",
        "W@N.#.#",
        "W::W",
        "cafe::add",
    ),
)

PASSAGE_CHARS = 120
_EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


def generate_synthetic_examples(
    documents: DataFrame, n_examples: int = 8000, max_passages: int = 500
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` with ground-truth ``spans``.

    Up to ``max_passages`` corpus passages are sampled by hash and stripped of digits and ``@``
    signs to serve as context. If the corpus has no text, values are generated without a passage.
    """
    prefixes = project(
        documents, passage=f"make_valid_utf8(left(text, {PASSAGE_CHARS}))"
    )
    sampled = (
        prefixes.dropna().orderBy(F.xxhash64("passage"), "passage").limit(max_passages)
    )
    passages = [re.sub("[0-9@]", "", row.passage) for row in sampled.collect()] or [""]

    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_example(Random(seed), passages) for seed in seeds.to_pylist()]
        )

    example = apply_text_udf(
        generate_batch, _EXAMPLE_SCHEMA, F.col("id").cast("string")
    )
    return documents.sparkSession.range(n_examples, numPartitions=4).select(
        F.inline(F.array(example))
    )


def _generate_example(rng: Random, passages: list[str]) -> dict:
    """Insert one synthetic value, or occasionally two consecutive ones, into a random passage."""
    words = rng.choice(passages).split(" ")
    insert_at = rng.randrange(len(words) + 1)
    text, spans = " ".join(words[:insert_at]), []
    is_positive = rng.random() < 0.55
    for value_index in range(1 + (rng.random() < 0.15)):
        kind = rng.choice(KINDS) if is_positive else None
        formats = FORMATS.get(kind, HARD_NEGATIVE_FORMATS)
        if not value_index and rng.random() < 0.4:
            text += f" {rng.choice(CUES.get(kind, NEGATIVE_CUES))}{rng.choice(['', ':', ' is'])}"
            formats += CUE_DEPENDENT_FORMATS.get(kind, ())
        value = _fill_template(rng, rng.choice(formats))
        if kind == "card":
            card_candidates = (value[:-1] + digit for digit in digits)
            value = next(
                card
                for card in card_candidates
                if passes_luhn(re.sub("[^0-9]", "", card))
            )
        text += f" {value}"
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    text += rng.choice([" ", " ", ". ", ", ", "\n"]) + " ".join(words[insert_at:])
    return {"text": text, "spans": spans}


def _fill_template(rng: Random, template: str) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(1, 10),
        "B": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 10))),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "info"]),
        "Y": lambda: rng.randrange(1950, 2030),
        "M": lambda: f"{rng.randrange(1, 13):02d}",
    }
    return "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
