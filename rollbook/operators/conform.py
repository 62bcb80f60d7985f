"""Conform a DataFrame to a table's schema: defaults, type casts and derived columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.clock import SECONDS_PER_DAY, parse_time
from rollbook.functions.text import to_fixed_width
from rollbook.operators.constraints import any_of
from rollbook.schema import CHAR, TIME, Field, TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec, today: date) -> DataFrame:
    """Add missing schema columns, defaulting to ``today`` where declared and to null otherwise.

    Defaults apply only to missing columns. Nulls in existing columns are preserved.
    """
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: F.lit(today if field.defaults_to_today else None).cast(
                field.spark_type
            )
            for field in missing_fields
        }
    )


def build_column_casts(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a cast expression for each schema column. Values that cannot be cast become null."""
    source_types = dict(df.dtypes)
    return {
        field.name: _cast_field(field, source_types[field.name])
        for field in spec.fields
    }


def conversion_failed(df: DataFrame, spec: TableSpec) -> Column:
    """Return a condition that is true if casting would turn any non-null value in a row into null."""
    casts = build_column_casts(df, spec).items()
    return any_of(F.isnotnull(name) & F.isnull(value) for name, value in casts)


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the schema columns to their declared types. Values are never truncated to fit."""
    return df.withColumns(build_column_casts(df, spec))


def add_derived_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the derived columns, which are computed once and stored with the row."""
    return df.withColumns({name: derive() for name, derive in spec.derived.items()})


def _cast_field(field: Field, source_type: str) -> Column:
    if field.type == TIME and source_type == "string":
        return parse_time(field.name)
    value = F.col(field.name).try_cast(field.spark_type)
    if field.type == TIME:
        return F.when(value.between(0, SECONDS_PER_DAY - 1), value)
    return to_fixed_width(value, field.width) if field.type == CHAR else value
