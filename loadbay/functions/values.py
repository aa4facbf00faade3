"""Strict conversions from raw strings to typed values. Malformed input returns null.

A plain cast is too permissive for a database load: it accepts exponents, tabs and other date formats. Each
conversion therefore validates the format with a regex and relies on the cast only for range and calendar checks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)

from loadbay.definitions import Field

DateParser = Callable[[Column], Column]

_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DOUBLE_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?+"
_SOURCE_TIMESTAMP_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ++([0-9]{1,2}:[0-9]{1,2})"
)
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}(?::[0-9]{2})?+"

# Candidate types for inference, each mapped to the value types it can represent. String is the fallback.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
    "timestamp_ntz": ("date", "timestamp_ntz"),
    "boolean": ("boolean",),
}
ALL_TYPES = tuple(_COMPATIBLE_TYPES)
NUMBER_TYPES = ALL_TYPES[:3]


def _matches_pattern(text: Column, pattern: str, padded: bool = True) -> Column:
    padding = " *+" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def parse_integer(text: Column, sql_type: str = "int", padded: bool = True) -> Column:
    """Parse ASCII digits with an optional sign, allowing surrounding spaces if ``padded``."""
    return when(
        _matches_pattern(text, _INTEGER_PATTERN, padded), text.try_cast(sql_type)
    )


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse plain decimal notation, rounding half away from zero to the type's scale."""
    return when(_matches_pattern(text, _DECIMAL_PATTERN), text.try_cast(sql_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a month-first source timestamp such as ``3/9/2023 8:05`` as ``timestamp_ntz``."""
    # Any other format matches the second alternative, which leaves the capture groups empty and fails the cast.
    iso = regexp_replace(
        text, rf"(?s)\A(?:{_SOURCE_TIMESTAMP_PATTERN}|.*+)\z", "$3-$1-$2 $4"
    )
    return iso.try_cast("timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """A cleaned or exported date: ``2023-03-09 08:05``, with or without seconds."""
    return when(
        _matches_pattern(text, _ISO_TIMESTAMP_PATTERN, padded=False),
        text.try_cast("timestamp_ntz"),
    )


def parse_exported_timestamp(text: Column) -> Column:
    """An exported date, which always has its seconds: ``2023-03-09 08:05:00``."""
    return when(F.length(text) == len("yyyy-MM-dd HH:mm:ss"), parse_iso_timestamp(text))


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``. Avoids ``date_format``, which shifts times in a daylight saving gap."""
    return substring(timestamp.cast("string"), 1, 16)


def format_decimal(number: Column) -> Column:
    """Format a decimal in plain notation without trailing fractional zeros: ``0.5``, ``1200``, ``0``."""
    # Unlike cast outside ANSI mode, try_cast never uses scientific notation.
    return regexp_replace(
        number.try_cast("string"), r"(\.[0-9]*[1-9])0+\z|\.0+\z", "$1"
    )


def format_float(number: Column) -> Column:
    """Format a float in plain notation with the fewest digits that round-trip: ``10000000000.0``, ``0.00001``."""
    text = number.cast("string")
    digits = regexp_replace(text, r"\A-|\.|0*E.*", "")
    point = substring_index(text, "E", -1).try_cast("int") + 1
    integer_part = when(point > 0, rpad(digits, point, "0")).otherwise("0")
    fraction = when(point > 0, substr(digits, point + 1)).otherwise(
        concat(repeat(lit("0"), -point), digits)
    )
    unsigned = concat_ws(
        ".", integer_part, coalesce(nullif(fraction, lit("")), lit("0"))
    )
    return when(
        text.contains("E"), concat(when(number < 0, "-").otherwise(""), unsigned)
    ).otherwise(text)


def format_value(value: Column, sql_type: str) -> Column:
    """Format a value of any type as a string for export.

    Numbers use plain notation, timestamps are truncated to seconds, binary is hex-encoded and complex types
    become JSON. Strings, dates and booleans use their default format, and decimals keep their full scale.
    """
    if sql_type in ("float", "double"):
        return format_float(value)
    if sql_type.startswith("timestamp"):
        return substring_index(value.cast("string"), ".", 1)
    if sql_type.startswith(("array", "map", "struct")):
        return to_json(value)
    return F.hex(value) if sql_type == "binary" else value.try_cast("string")


def enforce_varchar_length(text: Column, length: int) -> Column:
    """Apply ``VARCHAR(length)`` semantics: truncate excess trailing spaces and return null if still too long."""
    return when(octet_length(text) <= length, text).when(
        F.length(rtrim(text)) <= length, substring(text, 1, length)
    )


def convert(
    text: Column, field: Field, parse_date: DateParser = parse_timestamp
) -> Column:
    """Convert ``text`` to the type declared by ``field``."""
    if field.type == "string":
        return (
            text if field.length is None else enforce_varchar_length(text, field.length)
        )
    if field.type in ("int", "bigint"):
        return parse_integer(text, field.type)
    if field.type.startswith("decimal"):
        return parse_decimal(text, field.type)
    if field.type == "timestamp_ntz":
        return parse_date(text)
    raise ValueError(
        f"no conversion from text to {field.type}, the type of {field.name}"
    )


def infer_column_type(
    text: Column, types: Sequence[str] = NUMBER_TYPES, padded: bool = True
) -> Column:
    """Build an aggregate that returns the first of ``types`` compatible with every value.

    Falls back to ``string`` if no type matches or there are no non-null values. Each value maps to a bitmask of
    compatible types and the masks are combined with bitwise AND, so the result is independent of row order and
    partitioning. Numbers may have surrounding spaces if ``padded``.
    """
    integer_value = parse_integer(text, "bigint", padded)
    type_checks = {
        "int": lambda: integer_value.between(-(2**31), 2**31 - 1),
        "bigint": integer_value.isNotNull,
        "double": lambda: _matches_pattern(text, _DOUBLE_PATTERN, padded),
        "date": lambda: _matches_pattern(text, _ISO_DATE_PATTERN, padded=False)
        & text.try_cast("date").isNotNull(),
        "timestamp_ntz": lambda: parse_exported_timestamp(text).isNotNull(),
        "boolean": lambda: _matches_pattern(text, "(?i:true|false)", padded=False),
    }
    type_mask = when(text.isNull(), None)
    for value_type, check in type_checks.items():
        if bits := sum(
            1 << i
            for i, name in enumerate(types)
            if value_type in _COMPATIBLE_TYPES[name]
        ):
            type_mask = type_mask.when(check(), bits)
    common_mask = bit_and(type_mask.otherwise(0))
    candidates = (
        when(common_mask.bitwiseAND(1 << i) != 0, name) for i, name in enumerate(types)
    )
    return coalesce(*candidates, lit("string"))


def line_amount(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return the exact product of quantity and unit price, or null if either is null."""
    return col(quantity_col) * col(unit_price_col)


def total_amount(amount: Column) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(38,3)")


def total(number: Column | str) -> Column:
    """Return the sum of the non-null integers, or zero if there are none."""
    return coalesce(F.sum(number), lit(0)).cast("bigint")
