"""Reference implementations of the queries in DuckDB SQL.

Each query with an exact result has a file in its package's ``sql`` folder. The SQL is written for
clarity rather than scale, and tests compare the Spark job's output against it. A ``{{name}}``
placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_statement_names(*extra_roots: Path) -> set[str]:
    """Return the names of all SQL statements. ``extra_roots`` are additional packages with ``sql`` folders."""
    return set(_files(extra_roots))


def plain_sql(name: str, *extra_roots: Path) -> str:
    """Load the named SQL statement and expand its placeholders. It queries views named after the datasets."""
    template = _files(extra_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{plain_sql(match[1], *extra_roots)})",
        template,
    )


def _files(extra_roots: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_PACKAGE, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
