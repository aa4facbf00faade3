"""A sales star schema: one fact table, and dimensions for date, customer, product and country.

Key 0 is the unknown member in every dimension. Dimensions are append-only, so an assigned surrogate key
never changes. The fact table is partitioned by load, and rerunning a load overwrites its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, day, lit, month, when, year

from loadbay.definitions import PURCHASES_SCHEMA, TableSchema, Field
from loadbay.functions.missing import null_if_empty
from loadbay.functions.values import line_amount
from loadbay.operators.conform import (
    validate_records,
    get_valid_rows,
    get_invalid_records,
)
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import number_rows
from loadbay.operators.snapshots import (
    Snapshot,
    create_metrics_df,
    create_snapshot,
    materialize_parquet,
)
from loadbay.plans.loading import RowLoad, build_quarantine_definition, write_load
from loadbay.sources import catalog


class IntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension."""


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name within the schema, its surrogate key (``key``) and its natural key (``value``)."""

    table: str
    key: Field
    value: Field


DATES = Dimension("dim_date", Field("date_key", "int"), Field("sales_date", "date"))
DIMENSIONS = (
    DATES,
    Dimension("dim_customer", Field("customer_key", "bigint"), Field("customer_id")),
    Dimension("dim_product", Field("product_key", "bigint"), Field("stock_code")),
    Dimension("dim_country", Field("country_key", "bigint"), Field("country")),
)
_MEASURES = (
    Field("quantity", "int"),
    Field("unit_price", "decimal(8,3)"),
    Field("amount", "decimal(38,3)"),
)
FACTS = TableSchema.of(
    Field("load_no", "int"),
    Field("invoice_number"),
    *(dimension.key for dimension in DIMENSIONS),
    *_MEASURES,
)


def load_sales(purchases: DataFrame, schema: str, load_no: int) -> int:
    """Write typed purchase lines to the warehouse in ``schema`` as one load, and return the row count.

    Dimensions are loaded first, so an interrupted load leaves no orphaned facts and can be retried.
    Raises ``IntegrityError`` unless every fact row written matches exactly one row in each dimension.
    """
    spark = purchases.sparkSession
    line_items = purchases.select(
        lit(load_no).alias("load_no"),
        "invoice_number",
        col("invoice_date").cast("date").alias(DATES.value.name),
        *(
            null_if_empty(name).alias(name)
            for name in ("customer_id", "stock_code", "country")
        ),
        "quantity",
        "unit_price",
        line_amount().cast("decimal(38,3)").alias("amount"),
    )
    facts = line_items
    dimensions = {
        dimension: _extend_dimension(dimension, line_items, schema)
        for dimension in DIMENSIONS
    }
    for dimension, snapshot in dimensions.items():
        facts = join_lookup(
            facts, snapshot, [dimension.value.name], "left", nulls_match=True
        )
    n_facts = write_load(
        facts.select(*FACTS.names), f"{schema}.fact_sales", FACTS, str(load_no)
    )

    loaded_facts = catalog.read_table(spark, f"{schema}.fact_sales").where(
        col(catalog.LOAD_ID.name) == str(load_no)
    )
    _check_referential_integrity(loaded_facts, dimensions)
    return n_facts


def load_sales_records(records: DataFrame, schema: str, load_no: int) -> RowLoad:
    """Validate raw records against the purchase schema, pass valid ones to ``load_sales`` and quarantine the rest."""
    # Validate each record once. Raw values are only needed for invalid records, and facts do not use ``detail``.
    raw_cols = {name: when(~col("fits"), col(name)) for name in PURCHASES_SCHEMA.names}
    pruned_cols = {**raw_cols, "typed": col("typed").dropFields("detail")}
    validated_df = materialize_parquet(
        validate_records(records, PURCHASES_SCHEMA).withColumns(pruned_cols),
        "checked_records",
    )
    invalid_df = get_invalid_records(validated_df, PURCHASES_SCHEMA, "file_id")
    quarantine_schema = build_quarantine_definition(PURCHASES_SCHEMA)
    n_quarantined = write_load(
        invalid_df, f"{schema}.quarantine", quarantine_schema, str(load_no)
    )
    return RowLoad(
        load_sales(get_valid_rows(validated_df), schema, load_no), n_quarantined
    )


def read_sales(spark: SparkSession, schema: str) -> DataFrame:
    """Return the fact table joined to its dimensions, with each surrogate key followed by its natural key."""
    sales = catalog.read_table(spark, f"{schema}.fact_sales")
    for dimension in DIMENSIONS:
        sales = join_lookup(
            sales,
            catalog.read_table(spark, f"{schema}.{dimension.table}"),
            [dimension.key.name],
        )
    dimension_cols = (
        field.name
        for dimension in DIMENSIONS
        for field in (dimension.key, dimension.value)
    )
    return sales.select(
        "load_no",
        "invoice_number",
        *dimension_cols,
        *(field.name for field in _MEASURES),
    )


def _extend_dimension(
    dimension: Dimension, line_items: DataFrame, schema: str
) -> Snapshot:
    """Assign surrogate keys to new members, append them and return a snapshot of the full dimension."""
    spark = line_items.sparkSession
    table = f"{schema}.{dimension.table}"
    key_col = dimension.key.name
    value_col = dimension.value.name
    table_schema = TableSchema.of(dimension.key, dimension.value)
    catalog.create_table(spark, table, table_schema)
    existing = create_snapshot(catalog.read_table(spark, table), top=F.max(key_col))
    new_members = create_snapshot(
        join_lookup(
            line_items.select(value_col).dropna().distinct(),
            existing,
            [value_col],
            "anti",
        )
    )
    if existing.n_rows and not new_members.n_rows:
        return existing
    if dimension is DATES:
        keyed_df = new_members.rows.withColumn(
            key_col, year(value_col) * 10_000 + month(value_col) * 100 + day(value_col)
        )
    else:
        keyed_df = number_rows(new_members.rows, [value_col], key_col).withColumn(
            key_col, col(key_col) + (existing.figures["top"] or 0)
        )
    if not existing.n_rows:
        keyed_df = keyed_df.unionByName(
            create_metrics_df(spark, [{key_col: 0}], table_schema.schema)
        )
    catalog.append_once(keyed_df, table)
    return create_snapshot(catalog.read_table(spark, table))


def _check_referential_integrity(
    facts: DataFrame, dimensions: dict[Dimension, Snapshot]
) -> None:
    for dimension, snapshot in dimensions.items():
        key_col = dimension.key.name
        facts = join_lookup(
            facts,
            snapshot.rows.groupBy(key_col).agg(count("*").alias(f"n_{key_col}")),
            [key_col],
            "left",
        )
    violation_counts = facts.agg(
        *(
            count_if(~col(f"n_{dim.key.name}").eqNullSafe(1)).alias(dim.table)
            for dim in dimensions
        )
    ).first()
    if any(violation_counts):
        raise IntegrityError(
            f"facts without exactly one row in a dimension: {violation_counts.asDict()}"
        )
