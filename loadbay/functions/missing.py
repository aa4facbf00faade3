"""Missing-value detection for raw string columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, when

from loadbay.functions.sql_text import quoted_col, build_in_predicate, quote_name

# Null markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _is_missing_sql(col_name: str, markers: Sequence[str]) -> str:
    return f"({quote_name(col_name)} IS NULL OR {build_in_predicate(quote_name(col_name), markers)})"


def is_missing(col_name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the column is null or exactly matches a marker: ``NA`` is missing, ``na`` is not."""
    return expr(_is_missing_sql(col_name, markers))


def is_incomplete(
    col_names: Iterable[str], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Check whether any of the columns has a missing value."""
    return expr(
        " OR ".join(_is_missing_sql(col_name, markers) for col_name in col_names)
    )


def null_if_missing(col_name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers in the column with null."""
    return when(~is_missing(col_name, markers), quoted_col(col_name))


def is_non_empty(col_name: str) -> Column:
    """Check that the column is neither null nor empty. ``'0'`` and ``' '`` count as non-empty."""
    column = quoted_col(col_name)
    return column.isNotNull() & (column != "")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings in the column with null."""
    return nullif(quoted_col(col_name), lit(""))
