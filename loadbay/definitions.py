"""Table schemas. A single definition drives a table's reader, type conversions and DDL."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from loadbay.functions.sql_text import quote_name


@dataclass(frozen=True)
class Field:
    """A column definition: Spark SQL type, optional maximum string length and optional default (a SQL literal)."""

    name: str
    type: str = "string"
    length: int | None = None
    default: str | None = None

    @property
    def accepts_any_text(self) -> bool:
        return self.type == "string" and self.length is None

    @property
    def ddl(self) -> str:
        sql_type = self.type if self.length is None else f"varchar({self.length})"
        default_clause = "" if self.default is None else f" DEFAULT {self.default}"
        return f"{quote_name(self.name)} {sql_type}{default_clause}"


@dataclass(frozen=True)
class TableSchema:
    """The ordered column definitions of a table."""

    fields: tuple[Field, ...]

    @classmethod
    def of(cls, *fields: Field) -> TableSchema:
        return cls(fields)

    @classmethod
    def of_text(cls, *names: str) -> TableSchema:
        return cls(tuple(Field(name) for name in names))

    @classmethod
    def from_schema(cls, schema: StructType) -> TableSchema:
        return cls(
            tuple(
                Field(column.name, column.dataType.simpleString()) for column in schema
            )
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The column list for ``CREATE TABLE``, including lengths and defaults."""
        return ", ".join(field.ddl for field in self.fields)

    @property
    def schema(self) -> str:
        """The DataFrame schema string for the table."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def as_text(self) -> TableSchema:
        """Return the same columns as strings, as read from a file before type conversion."""
        return TableSchema.of_text(*self.names)

    def plus(self, *fields: Field) -> TableSchema:
        return TableSchema(self.fields + fields)

    def with_fields(self, *fields: Field) -> TableSchema:
        """Return a copy in which the given fields replace those with the same name."""
        overrides = {field.name: field for field in fields}
        return TableSchema(
            tuple(overrides.get(field.name, field) for field in self.fields)
        )

    def without_defaults(self) -> TableSchema:
        return TableSchema(tuple(replace(field, default=None) for field in self.fields))


FILE_ID = Field("file_id", "bigint")
ARRIVED_AT = Field("arrived_at", "timestamp_ntz")

PURCHASES_SCHEMA = TableSchema.of(
    Field("invoice_number", default="'1'"),
    Field("stock_code", length=30, default="''"),
    Field("detail", length=1000, default="''"),
    Field("quantity", "int", default="0"),
    Field("invoice_date", "timestamp_ntz"),
    Field("unit_price", "decimal(8,3)", default="1"),
    Field("customer_id", default="'1'"),
    Field("country", length=30),
)

IMPORTED_PURCHASES_SCHEMA = PURCHASES_SCHEMA.without_defaults().with_fields(
    Field("invoice_number", length=20),
    Field("stock_code", length=20),
    Field("customer_id", "int"),
)

KNOWN_CUSTOMER_PURCHASES_SCHEMA = IMPORTED_PURCHASES_SCHEMA.with_fields(
    Field("invoice_number", length=10),
    Field("country", length=20),
)

RAW_PURCHASES_SCHEMA = PURCHASES_SCHEMA.as_text()

CHART_MARKETS = ("us", "uk", "de", "fr", "ca", "au")

CHARTS_SCHEMA = TableSchema.of(
    Field("chart_month", length=10),
    Field("chart_position", "int"),
    Field("artist", length=100),
    Field("song", length=100),
    Field("indicative_revenue", "decimal(38,18)"),
    *(Field(market, "int") for market in CHART_MARKETS),
)

RAW_REVIEWS_SCHEMA = TableSchema.of_text("cid", "review_str", "id_review")

RAW_LOANS_SCHEMA = TableSchema.of_text(
    "as_of_year",
    "respondent_id",
    "loan_type_name",
    "loan_purpose_name",
    "loan_amount_000s",
    "action_taken_name",
    "state_name",
    "county_name",
    "county_code",
    "applicant_ethnicity",
    "applicant_sex_name",
    "applicant_income_000s",
)

LOAN_EXTRACT_SCHEMA = TableSchema.of_text(
    "loan_purpose_name",
    "county_name",
    "county_code",
    "applicant_ethnicity",
    "applicant_sex_name",
    "applicant_income_000s",
)
