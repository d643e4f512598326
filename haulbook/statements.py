"""Reference DuckDB SQL statements that tests compare query results against.

The files are in the ``sql`` folder next to the code they describe. ``{{name}}`` includes another
file, and ``{{name first | second}}`` also substitutes that file's ``$1`` and ``$2`` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(.*?)\}\}", re.DOTALL)


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Models and estimates are tested separately."""
    return name in _SQL_FILES


def render_statement(name: str, *arguments: str) -> str:
    """Render a query's full SQL statement, which reads views named after the source tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return expand(
        re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1].strip(), template)
    )


def expand(sql: str) -> str:
    """Resolve the includes in a SQL fragment."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({render_statement(match[1], *match[2].split('|'))})", sql
    )
