"""Reference DuckDB SQL that specifies the expected result of a query.

Each package keeps these specs in its `sql` folder, one file per result. They are written for
clarity rather than scalability, and the tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for the named result."""
    return name in _SQL_FILES


def load_sql_spec(name: str) -> str:
    """Load the named SQL spec, recursively inlining each `{{other}}` reference as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_spec(match.group(1))})", sql
    )
