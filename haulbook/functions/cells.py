"""Parsers for manually entered cell values. Each returns a typed value or null and never raises.

A parser takes a column name (or a SQL expression) and returns a native Spark expression. Parsers
run on every source row, so each tries a fast path for the common format before the general case.
They are also kept short: codegen puts all of a scan's parsers into one method, which must stay
small enough to compile efficiently.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PLATE = "(sem placa)"

# Dates outside this range are data entry errors. The range also bounds every table keyed by day.
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(2199, 12, 31)
SPREADSHEET_EPOCH = date(1899, 12, 30)

# Numbers are below 10^12 with six decimal places, so sums are exact regardless of partitioning.
NUMBER_TYPE = "DECIMAL(18, 6)"

# The characters with the Unicode property White_Space.
_ASCII_SPACES = "\t\n\v\f\r "
_UNICODE_SPACES = "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_DAY_PATTERN = r"(?:19|20|21)\d\d-\d\d-\d\d(?: \d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?"


def _matches_exactly(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A{pattern}\z'"


def _matches_with_padding(cell: str, pattern: str) -> str:
    return _matches_exactly(cell, f"{SPACE_PATTERN}*+{pattern}{SPACE_PATTERN}*+")


def _trim_unicode(cell: str) -> str:
    return f"btrim({cell}, '{_ASCII_SPACES}{_UNICODE_SPACES}')"


def _trim(cell: str) -> str:
    is_ascii = f"length({cell}) = octet_length({cell})"
    return f"btrim({cell}, IF({is_ascii}, '{_ASCII_SPACES}', '{_ASCII_SPACES}{_UNICODE_SPACES}'))"


def _extract_full_match(cell: str, pattern: str) -> str:
    """Build SQL that returns the trimmed text if it fully matches the pattern, otherwise null."""
    return f"""CASE
        WHEN {_matches_exactly(cell, pattern)} THEN {cell}
        WHEN {_matches_with_padding(cell, pattern)} THEN {_trim_unicode(cell)}
    END"""


def _parse_number(cell: str) -> str:
    return f"try_cast({_extract_full_match(cell, _NUMBER_PATTERN)} AS {NUMBER_TYPE})"


def _parse_number_fallback(cell: str) -> str:
    """Like ``_parse_number`` but generates less code, for values that missed a fast path."""
    text = f"IF({_matches_with_padding(cell, _NUMBER_PATTERN)}, {_trim_unicode(cell)}, NULL)"
    return f"try_cast({text} AS {NUMBER_TYPE})"


def _strip_float_suffix(cell: str) -> str:
    return rf"regexp_replace({_trim(cell)}, r'\.0\z', '')"


def _zero_pad(text: str, width: int) -> str:
    return f"lpad({text}, greatest(length({text}), {width}), '0')"


def trimmed(cell: str, if_null: str | None = None) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = F.expr(_trim(cell))
    return text if if_null is None else F.coalesce(text, F.lit(if_null))


def clean(cell: str) -> Column:
    """Trim and uppercase the text; null becomes ''."""
    return F.expr(f"coalesce(upper({_trim(cell)}), '')")


def number(cell: str) -> Column:
    """Parse text as a decimal; invalid values such as '1.234,50' and '#N/D' become null."""
    return F.expr(_parse_number(cell))


def amount(cell: str) -> Column:
    """Parse text as a decimal, defaulting to 0."""
    return F.expr(f"coalesce({_parse_number(cell)}, 0)")


def brazilian_amount(cell: str) -> Column:
    """Parse an amount such as '2.468,15', treating every dot as a thousands separator."""
    return amount(f"translate({cell}, ',.', '.')")


def double_amount(cell: str) -> Column:
    """Convert a double to a decimal; null, NaN and out-of-range values become 0.

    Spark casts doubles to decimals via strings. Exact multiples of 1e-6 skip that conversion.
    """
    millionths = f"rint({cell} * 1e6)"
    return F.expr(f"""IF(
            abs({cell}) < 1e9 AND {millionths} / 1e6 = {cell},
            CAST(CAST({millionths} AS BIGINT) * 0.000001BD AS {NUMBER_TYPE}),
            coalesce(try_cast({cell} AS {NUMBER_TYPE}), 0)
        )""")


def code(cell: str) -> Column:
    """Parse text as an integer: '123.0' and '00123' become 123, and '3.188' becomes null."""
    return F.expr(f"""CASE
            WHEN {_matches_exactly(cell, "[0-9]{1,12}")} THEN CAST({cell} AS BIGINT)
            WHEN {_parse_number_fallback(cell)} % 1 = 0 THEN CAST({_parse_number_fallback(cell)} AS BIGINT)
        END""")


def number_text(cell: str) -> Column:
    """Normalise a numeric string: '03' and '3.0' become '3', and '2.50' becomes '2.5'."""
    decimal_text = f"CAST({_parse_number_fallback(cell)} AS STRING)"
    normalised = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_text}))"
    return F.expr(
        f"IF({_matches_exactly(cell, '[1-9][0-9]{0,11}')}, {cell}, {normalised})"
    )


def day(cell: str) -> Column:
    """Parse a 'yyyy-MM-dd' date, ignoring any trailing time; invalid dates become null."""
    return F.expr(f"try_cast({_extract_full_match(cell, _DAY_PATTERN)} AS DATE)")


def day_or_serial(cell: str) -> Column:
    """Parse a date string or a spreadsheet serial date."""
    min_serial, max_serial = (
        (bound - SPREADSHEET_EPOCH).days for bound in (MIN_DATE, MAX_DATE)
    )
    serial = number(cell).cast("bigint")
    from_serial = F.date_add(F.expr(f"DATE '{SPREADSHEET_EPOCH}'"), serial.cast("int"))
    return F.coalesce(
        day(cell), F.when(serial.between(min_serial, max_serial), from_serial)
    )


def company(cell: str) -> Column:
    """Normalise a company code, zero-padding to at least two characters: ' 9.0' becomes '09'."""
    normalised = _zero_pad(_strip_float_suffix(cell), 2)
    return F.expr(f"IF({_matches_exactly(cell, '[0-9]{2,}')}, {cell}, {normalised})")


def company_from_integer(cell: str) -> Column:
    """Format an integer company code to match the output of ``company``."""
    return F.expr(f"IF({cell} >= 0 AND {cell} < 10, '0', '') || CAST({cell} AS STRING)")


def postal_code(cell: str) -> Column:
    """Extract the digits of a postal code and restore leading zeros dropped by spreadsheets."""
    digits = f"coalesce(regexp_replace({_strip_float_suffix(cell)}, '[^0-9]', ''), '')"
    is_digits_only = _matches_exactly(cell, "[0-9]{1,8}")
    return F.expr(f"IF({is_digits_only}, lpad({cell}, 8, '0'), {_zero_pad(digits, 8)})")


def plate(cell: str) -> Column:
    """Normalise a licence plate to uppercase letters and digits, or ``NO_PLATE`` if none remain."""
    normalised = f"regexp_replace(upper({cell}), '[^A-Z0-9]', '')"
    return F.expr(f"coalesce(nullif({normalised}, ''), '{NO_PLATE}')")
