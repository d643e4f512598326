"""Find PII spans in a single text with strict patterns, and candidate spans with looser ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# A text that does not match this pattern cannot contain a strict or candidate span.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|::|(:[a-f]+){3}|[\[( ]at[\]) ] ?[^ .]+(\.\pL| ?[\[( ]dot)"
)

# Context words that indicate each PII kind, and words that indicate non-PII numbers.
CUES = {
    "email": ("mail", "email", "contact", "write", "reach", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login", "server"),
    "card": ("card", "visa", "mastercard", "amex", "paid", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NEGATIVE_CUES = (
    "version",
    "build",
    "order",
    "invoice",
    "isbn",
    "serial",
    "ref",
    "total",
    "section",
)
CONTEXT_CHARS = 30

# The optional trailing groups let a failed match consume its whole run, keeping the scan linear.
_STRICT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_DOMAIN = re.compile(rf"(?i)(?: ?@ ?| at | ?[\[(]at[\])] ?)[\w-]++(?:{_DOT}[\w-]++)++")
_MAILBOX = re.compile(rf"(?i)(?<![\w%+-])[\w%+-]++(?:{_DOT}[\w%+-]++)*+\Z")
_IPV4 = re.compile(r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))")
_IPV6 = re.compile(r"(?<![\w:])[0-9a-fA-F]{0,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])")
_NUMBER_CHAIN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_PARTS = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\b\d\d?[./-]\d\d?[./-](19|20)\d\d\b"
)
_MAX_MAILBOX_LENGTH = 96
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))


class Span(NamedTuple):
    """A PII kind and its half-open range ``[start, end)`` in code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches. Invalid matches are not rescanned."""
    for kind, pattern in _STRICT_PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, _DIGITS.findall(match[0])):
                    yield Span(kind, *match.span())


def _is_valid(kind: str, digit_groups: list[str]) -> bool:
    digits = "".join(digit_groups)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in digit_groups)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans, which may overlap.

    These include obfuscated addresses, IPv6 addresses, and every sequence of digit groups with the
    length of a phone or card number.
    """
    for domain in _DOMAIN.finditer(text):
        if mailbox := _MAILBOX.search(
            text, max(0, domain.start() - _MAX_MAILBOX_LENGTH), domain.start()
        ):
            yield Span("email", mailbox.start(), domain.end())
    yield from (Span("ip", *match.span(1)) for match in _IPV4.finditer(text))
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    for chain in _NUMBER_CHAIN.finditer(text):
        group_spans = [group.span() for group in _DIGITS.finditer(text, *chain.span())]
        for first, (start, _) in enumerate(group_spans):
            n_digits, prev_char = 0, text[start - 1 : start]
            for last in range(first, len(group_spans)):
                group_start, end = group_spans[last]
                n_digits += end - group_start
                if n_digits > _MAX_DIGITS:
                    break
                for kind, valid_counts in _DIGIT_COUNTS.items():
                    if n_digits in valid_counts:
                        has_prefix = (
                            prev_char == "+"
                            or prev_char == "("
                            and ")" in text[start:end]
                        )
                        yield Span(kind, start - has_prefix, end)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    right_context = text[span.end : span.end + 3]
    digit_groups = _DIGITS.findall(value)
    parts = _PARTS.findall(value) or [""]
    digits = "".join(digit_groups)
    sizes = list(map(len, parts))
    context_words = _PARTS.findall(left_context)
    return [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            len(digits),
            len(parts),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *map(value.count, "+(.- /:@["),
        int(digits[:1] or -1),
        _is_valid(span.kind, digit_groups),
        bool(_DATE.search(value)),
        "::" in value,
        "dot" in value.lower(),
        parts[-1].isalpha(),
        *_extract_adjacency_features(left_context[:-4:-1]),
        *_extract_adjacency_features(right_context),
        any(cue in context_words for cue in CUES[span.kind]),
        any(cue in context_words for cue in NEGATIVE_CUES),
    ]


def _extract_adjacency_features(context: str) -> tuple[bool, bool, bool]:
    """Return whether a span is adjacent to a word, joined to another number, or near a digit.

    ``context`` holds the characters on one side of the span, nearest first.
    """
    joins_number = (
        context[:1] in "+(.-/,:" and context[1:2].isdigit() or context[:1] == "+"
    )
    return context[:1].isalnum(), joins_number, any(map(str.isdigit, context))
