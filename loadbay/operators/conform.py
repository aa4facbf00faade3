"""Validation of text records against a table schema.

Each validated record has a ``fault`` column: null if the record is valid, otherwise a struct with
the ``reason``, and the ``column_name`` and ``value`` of the first invalid field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, raise_error, when

from loadbay.definitions import TableSchema, Field
from loadbay.functions.sql_text import quote_text
from loadbay.functions.values import (
    DateParser,
    convert,
    enforce_varchar_length,
    parse_timestamp,
)
from loadbay.operators.rows import derive_once

_ERROR_TYPE = "struct<reason: string, column_name: string, value: string>"


def build_error(reason: str, value: str = "NULL", column_name: str = "NULL") -> Column:
    """Build an error struct for the ``fault`` column. ``value`` and ``column_name`` are SQL expressions."""
    return expr(_build_error_sql(reason, value, column_name))


def add_error(records: DataFrame, error: Column) -> DataFrame:
    """Set ``fault`` to ``error`` for records that do not already have an error."""
    existing_error = ["fault"] if "fault" in records.columns else []
    return records.withColumn("fault", coalesce(*existing_error, error))


def validate_records(
    records: DataFrame, schema: TableSchema, parse_date: DateParser = parse_timestamp
) -> DataFrame:
    """Cast text records to the schema's types, keeping the raw text alongside the result.

    Adds the ``typed`` struct, the names of invalid fields in ``failed_columns``, the ``fits`` flag
    and ``fault``. Null is valid in every column. A record with an existing error is always invalid.
    """
    fields_to_validate = [
        field for field in schema.fields if not field.accepts_any_text
    ]
    typed_names = {field.name: f"_typed_{field.name}" for field in fields_to_validate}
    casts = {
        typed_names[field.name]: convert(col(field.name), field, parse_date)
        for field in fields_to_validate
    }
    converted = derive_once(records, casts) if casts else records

    # Building these expressions as SQL takes four JVM calls instead of several per field.
    existing_error = (
        "fault" if "fault" in records.columns else f"CAST(NULL AS {_ERROR_TYPE})"
    )
    failure_conditions = {
        name: f"{name} IS NOT NULL AND {typed_name} IS NULL"
        for name, typed_name in typed_names.items()
    }
    columns = [f"{typed_names.get(name, name)} AS {name}" for name in schema.names]
    failed_names = [
        f"if({condition}, '{name}', '')"
        for name, condition in failure_conditions.items()
    ]
    errors = [
        f"if({condition}, {_build_error_sql('bad_value', name, repr(name))}, NULL)"
        for name, condition in failure_conditions.items()
    ]
    validation_exprs = {
        "typed": f"struct({', '.join(columns)})",
        "failed_columns": f"array_remove(array({', '.join([quote_text(''), *failed_names])}), '')",
        "fits": f"NOT ({' OR '.join([f'{existing_error} IS NOT NULL', *failure_conditions.values()])})",
        "fault": f"coalesce({', '.join([existing_error, *errors])})",
    }
    return converted.withColumns(
        {name: expr(sql) for name, sql in validation_exprs.items()}
    ).drop(*casts)


def get_valid_rows(validated_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the valid records, with ``passthrough_columns`` followed by the typed columns."""
    return validated_df.where("fits").select(*passthrough_columns, "typed.*")


def get_invalid_records(
    validated_df: DataFrame, schema: TableSchema, *passthrough_columns: str
) -> DataFrame:
    """Return the invalid records, with ``passthrough_columns`` followed by the raw text and ``failed_columns``.

    Records that are corrupt or have the wrong number of fields are also preserved in full in
    ``malformed_record``.
    """
    malformed_record = expr(
        "if(fault.reason IN ('field_count', 'broken'), fault.value, NULL) AS malformed_record"
    )
    return validated_df.where("NOT fits").select(
        *passthrough_columns, *schema.names, "failed_columns", malformed_record
    )


def enforce_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Apply the schema's length limits, column order and defaults to typed rows, for sinks that do not enforce them.

    Excess spaces are trimmed, other overlong text raises an error, and missing columns get their defaults.
    """

    def conform_column(field: Field) -> Column:
        if field.name not in df.columns:
            return expr(field.default or "NULL").cast(field.type)
        value = col(field.name).cast(field.type)
        if field.length is None:
            return value
        length_error = raise_error(
            f"{field.name} is longer than {field.length} characters"
        )
        return when(
            value.isNotNull(),
            coalesce(enforce_varchar_length(value, field.length), length_error),
        )

    return df.select(
        *(conform_column(field).alias(field.name) for field in schema.fields)
    )


def _build_error_sql(reason: str, value: str, column_name: str) -> str:
    return (
        f"CAST(struct({quote_text(reason)}, {column_name}, {value}) AS {_ERROR_TYPE})"
    )
