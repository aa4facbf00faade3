"""Quoting for identifiers and literals in SQL statements and expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    """Quote a single identifier, which may contain any characters."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified name such as ``schema.table``."""
    return ".".join(quote_name(part) for part in name.split("."))


def quote_text(value: str) -> str:
    """Quote a string literal. ``$`` is also escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def build_in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate. A long list is much faster to pass as SQL than through ``Column.isin``."""
    literals = ", ".join(quote_text(value) for value in values)
    return f"({expression} IN ({literals}))" if literals else "false"


def quoted_col(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains a dot."""
    return col(quote_name(name))
