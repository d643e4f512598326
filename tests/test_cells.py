"""Tests for parsing raw cell values. All inputs are synthetic, many deliberately malformed."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values, title_case_town
from tests.support import configured, create_dataframe

NBSP = chr(0xA0)
EM_SPACE = chr(0x2003)
ZERO_WIDTH = chr(0x200B)

EXAMPLES = {
    cells.trimmed: {
        " a b\t\n": "a b",
        f"{NBSP}é{EM_SPACE} ": "é",
        f"{ZERO_WIDTH}a": f"{ZERO_WIDTH}a",
        None: None,
    },
    cells.clean: {f" são paulo{NBSP}": "SÃO PAULO", " ": "", None: ""},
    cells.number: {
        "12.5": Decimal("12.5"),
        f"{NBSP}-.5 ": Decimal("-0.5"),
        "+7.": 7,
        "1.5E3": 1500,
        "0.0000005": Decimal("0.000001"),
        "999999999999": 999999999999,
        **dict.fromkeys(
            ["1e12", "1.234,50", "#N/D", "NaN", "1 2", "1d", "0x1", "٣", "."]
        ),
        **dict.fromkeys(["", None]),
    },
    cells.amount: {"-3": -3, "#DIV/0!": 0, None: 0},
    cells.brazilian_amount: {
        "2.468,15": Decimal("2468.15"),
        "1.200": 1200,
        "12 kg": 0,
        None: 0,
    },
    cells.code: {
        "123": 123,
        "00123": 123,
        " 123.0": 123,
        "1e2": 100,
        "-4": -4,
        **dict.fromkeys(["3.188", "1000000000000", "AVULSO", "", None]),
    },
    cells.number_text: {
        "03": "3",
        "100.0": "100",
        "2.50": "2.5",
        "-0.0": "0",
        "1234567": "1234567",
        "0.000001": "0.000001",
        "x3": None,
    },
    cells.day: {
        "2024-02-29": date(2024, 2, 29),
        f" 2026-03-10 23:59:59{NBSP}": date(2026, 3, 10),
        "1900-01-01": date(1900, 1, 1),
        "2199-12-31": date(2199, 12, 31),
        **dict.fromkeys(
            ["2026-02-29", "2026-3-1", "2026-03-1 ", "2026-03-1T", "2026-03", "2026"]
        ),
        **dict.fromkeys(
            ["1899-12-31", "2200-01-01", "0000-00-00", "2026-03-10T10:00", "46000"]
        ),
        **dict.fromkeys(["2026-03-10 later", "10/03/2026", "", None]),
    },
    cells.day_or_serial: {
        "45292": date(2024, 1, 1),
        "45292.99": date(2024, 1, 1),
        "2": date(1900, 1, 1),
        "2024-01-02": date(2024, 1, 2),
        **dict.fromkeys(["1", "-5", "999999999999", "soon", None]),
    },
    cells.company: {
        "9": "09",
        " 9.0 ": "09",
        "105": "105",
        "9.00": "9.00",
        "": "00",
        None: None,
    },
    cells.postal_code: {
        "1310100": "01310100",
        "1310100.0 ": "01310100",
        "01310-100": "01310100",
        "123456789": "123456789",
        "S/CEP": "00000000",
        None: "00000000",
    },
    cells.plate: {" abc-1d23": "ABC1D23", "-": cells.NO_PLATE, None: cells.NO_PLATE},
}


def read(spark, reader, values, value_type="string") -> list:
    df = create_dataframe(spark, enumerate(values), f"n int, cell {value_type}")
    return [row[1] for row in sorted(df.select("n", reader("cell")).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", EXAMPLES, ids=lambda reader: reader.__name__)
def test_parses_example_values(spark, reader, ansi):
    expected = EXAMPLES[reader]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(expected, read(spark, reader, expected))) == expected


def parse_decimal(text: str) -> Decimal | None:
    value = Decimal(text)
    if not value.is_finite() or abs(value) >= 10**12:
        return None
    rounded = value.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**12 else None


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789..+- ,x", max_size=15), min_size=150, max_size=150))
def test_number_parsing_matches_python_decimal(spark, texts):
    is_number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)").fullmatch
    expected = [
        parse_decimal(text) if is_number(text.strip()) else None for text in texts
    ]
    assert read(spark, cells.number, texts) == expected


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats() | st.integers(-(10**15), 10**15).map(lambda n: n / 1e6),
        min_size=100,
    )
)
def test_both_double_conversion_paths_are_exact(spark, values):
    expected = [parse_decimal(repr(value)) or 0 for value in values]
    assert read(spark, cells.double_amount, values, "double") == expected


def test_parser_fast_paths_match_reference_implementation(spark):
    alphabet = [
        "",
        "0",
        "1",
        "9",
        ".",
        "-",
        "e",
        "z",
        "~",
        "é",
        " ",
        "\t",
        "\0",
        "\x1f",
        "\x7f",
        NBSP,
    ]
    texts = sorted({"".join(chars) for chars in product(alphabet, repeat=3)})
    stripped = [text.strip(f" \t{NBSP}") for text in texts]
    is_number = re.compile(r"-?(\d+\.?\d*|\.\d+)(e\d)?").fullmatch
    numbers = [Decimal(text) if is_number(text) else None for text in stripped]
    assert read(spark, cells.trimmed, texts) == stripped
    assert read(spark, cells.code, texts) == [
        None if n is None or n % 1 else n for n in numbers
    ]
    normalized = [None if n is None else f"{(n + 0).normalize():f}" for n in numbers]
    assert read(spark, cells.number_text, texts) == normalized


def test_single_character_typos_parse_only_as_valid_iso_dates(spark):
    day = "2026-10-21"
    texts = [day[:n] + typo + day[n + 1 :] for n in range(10) for typo in "039- T+:.é"]

    def parse_iso_date(text: str) -> date | None:
        try:
            parsed_date = date.fromisoformat(text)
        except ValueError:
            return None
        return (
            parsed_date
            if str(parsed_date) == text and 1900 <= parsed_date.year <= 2199
            else None
        )

    assert read(spark, cells.day, texts) == [parse_iso_date(text) for text in texts]


def test_title_case_town_keeps_inner_particles_lowercase(spark):
    expected = {
        "RIO  DAS\tPEDRAS": "Rio das Pedras",
        "DO MEIO DE DA DOS": "Do Meio de da Dos",
        "EMBU-MIRIM D'OESTE E ÁGUA": "Embu-mirim D'oeste E Água",
        "": "",
    }
    assert read(spark, lambda column: title_case_town(F.col(column)), expected) == list(
        expected.values()
    )


def test_map_values_treats_special_characters_literally(spark):
    mapping = {"it's \\ ${x}": "100%'"}
    actual = read(
        spark,
        lambda column: map_values(F.col(column), mapping, F.lit("?")),
        [*mapping, "", None],
    )
    assert actual == ["100%'", "?", "?"]
