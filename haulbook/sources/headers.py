"""Header normalization and column resolution for source tables."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache


class SourceError(ValueError):
    """Raised when an input is missing or invalid."""


class MissingColumnsError(SourceError):
    """Raised when an input is missing required columns."""

    def __init__(
        self, source: str, missing: Sequence[str], present: Sequence[str]
    ) -> None:
        self.missing = sorted(missing)
        self.present = list(present)
        super().__init__(
            f"{source}: missing columns {self.missing}; present are {self.present}"
        )


@dataclass(frozen=True)
class Field:
    """A source table column. A missing optional column is filled with ``default``."""

    name: str
    headers: tuple[str, ...] = ()
    type: str = "string"
    optional: bool = False
    default: str | None = None


def normalize_header(header: str) -> str:
    """Normalize a header to uppercase ASCII alphanumerics: 'Razão Social' -> 'RAZAOSOCIAL'."""
    decomposed = unicodedata.normalize("NFKD", header).upper()
    return "".join(char for char in decomposed if char.isascii() and char.isalnum())


@cache
def folded_letters() -> dict[str, str]:
    """Map each character ``normalize_header`` retains to its normalized form, for use in Spark."""
    return {
        char: normalized
        for char in map(chr, range(0x20000))
        if (normalized := normalize_header(char))
    }


@dataclass(frozen=True)
class Layout:
    """The schema of a source table and the format of its exported sheets."""

    name: str
    fields: tuple[Field, ...]
    title_lines: int = 0
    by_prefix: bool = False
    may_be_absent: bool = False

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def demanding(self, names: Sequence[str]) -> Layout:
        """Return a copy of the layout with only the named columns, all marked as required."""
        required_fields = (
            replace(field, optional=False)
            for field in self.fields
            if field.name in names
        )
        return replace(self, fields=tuple(required_fields))

    def spellings(self, field: Field) -> list[str]:
        """Return a field's normalized header aliases in priority order."""
        fallback_names = () if self.by_prefix and field.headers else (field.name,)
        return [
            normalize_header(header) for header in (*field.headers, *fallback_names)
        ]

    def locate(self, headers: Sequence[str]) -> dict[str, int | None]:
        """Map each field name to its index in ``headers``, or None for a missing optional field."""
        normalized_headers = [normalize_header(header) for header in headers]
        positions = {
            field.name: self._position(field, normalized_headers)
            for field in self.fields
        }
        missing = [
            f.name for f in self.fields if positions[f.name] is None and not f.optional
        ]
        if missing:
            raise MissingColumnsError(self.name, missing, headers)
        return positions

    def _position(self, field: Field, normalized_headers: list[str]) -> int | None:
        aliases = self.spellings(field)
        matches = [
            normalized_headers.index(alias)
            for alias in aliases
            if alias in normalized_headers
        ]
        if self.by_prefix:
            matches += [
                n
                for n, header in enumerate(normalized_headers)
                if header.startswith(tuple(aliases))
            ]
        return matches[0] if matches else None
