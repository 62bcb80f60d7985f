"""Data quality checks that return the violating rows or values for each constraint type.

Rows are identified by ``row_id`` (the first key column) and ``second_id`` (the second, if any).
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import constraints, union_all
from rollbook.operators.constraints import RowRule
from rollbook.schema import (
    CAPACITY_CHECK,
    GRADE_POINT_CHECK,
    WEEKDAY_CHECK,
    Check,
    TableSpec,
    id_column,
)
from rollbook.sources.tables import Source, Tables, open_tables, get_table_specs


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as null."""
    return _find_rule_violations(
        open_tables(spark, source),
        lambda rule: rule.kind == "not_null",
        lambda rule: [F.lit(rule.field.name).alias("column_name")],
    )


def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that exceed their maximum length, reporting the length but never the content."""
    return _find_rule_violations(
        open_tables(spark, source),
        lambda rule: rule.kind == "length",
        lambda rule: [
            F.lit(rule.field.name).alias("column_name"),
            constraints.field_length(rule.field).alias("actual_length"),
            F.lit(rule.field.width).alias("max_length"),
        ],
    )


def check_value_rules(
    spark: SparkSession,
    source: Source,
    checks: Iterable[Check] = (WEEKDAY_CHECK, CAPACITY_CHECK, GRADE_POINT_CHECK),
) -> DataFrame:
    """Find rows that fail the given check constraints, with the invalid value as a string."""
    checks = tuple(checks)
    return _find_rule_violations(
        open_tables(spark, source),
        lambda rule: rule.field.check in checks and rule.kind == rule.field.check.kind,
        lambda rule: [
            F.lit(rule.field.check.name).alias("rule"),
            F.col(rule.field.name).cast("string").alias("bad_value"),
        ],
    ).select("rule", "row_id", "second_id", "bad_value")


def check_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Find meetings whose day is not a valid weekday name."""
    return check_value_rules(spark, source, [WEEKDAY_CHECK])


def check_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Find courses whose capacity is null or out of range."""
    return check_value_rules(spark, source, [CAPACITY_CHECK])


def check_grade_point(spark: SparkSession, source: Source) -> DataFrame:
    """Find grades with a null or out-of-range grade point and count the affected enrollments."""
    tables = open_tables(spark, source)
    enrollments_by_grade = tables["enrollment"].groupBy(
        F.col("grade_id").alias("row_id")
    )
    return (
        check_value_rules(spark, tables, [GRADE_POINT_CHECK])
        .join(
            enrollments_by_grade.agg(F.count("*").alias("enrollment_rows")),
            "row_id",
            "left",
        )
        .selectExpr("row_id AS grade_id", "bad_value", "enrollment_rows")
        .fillna({"enrollment_rows": 0})
    )


def check_primary_keys(
    spark: SparkSession, source: Source, key_sizes: Iterable[int] = (1, 2)
) -> DataFrame:
    """Find duplicate primary keys. All tables are counted in a single shuffle."""
    tables, key_sizes = open_tables(spark, source), set(key_sizes)
    keys = union_all(
        tables[spec.name].selectExpr(*_row_identifier_exprs(spec, "key_id"))
        for spec in get_table_specs(tables).values()
        if spec.key_size in key_sizes
    )
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )


def check_single_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in tables with a single-column primary key."""
    return check_primary_keys(spark, source, [1]).drop("second_id")


def check_composite_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate composite keys in junction tables."""
    return check_primary_keys(spark, source, [2])


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-null foreign key values with no parent row, with the row count for each.

    Each child table is scanned once. Values are aggregated before the join, so a hot key
    contributes only one row to it.
    """
    tables = open_tables(spark, source)
    child_specs = [
        spec for spec in get_table_specs(tables).values() if spec.foreign_keys
    ]
    foreign_keys = [
        (spec.name, field) for spec in child_specs for field in spec.foreign_keys
    ]
    parent_tables = sorted({field.parent for _, field in foreign_keys})

    def unpivot_foreign_keys(spec: TableSpec) -> DataFrame:
        stack_rows = [
            f"{foreign_keys.index((spec.name, field))}, {parent_tables.index(field.parent)}, {field.name}"
            for field in spec.foreign_keys
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (link, parent, missing_id)"
        return tables[spec.name].selectExpr(stack_expr)

    child_keys = union_all(map(unpivot_foreign_keys, child_specs)).dropna(
        subset="missing_id"
    )
    parent_keys = union_all(
        tables[parent].selectExpr(
            f"{index} AS parent", f"{id_column(parent)} AS missing_id"
        )
        for index, parent in enumerate(parent_tables)
    )
    key_counts = child_keys.groupBy(*child_keys.columns).agg(
        F.count("*").alias("row_count")
    )
    return key_counts.join(parent_keys.distinct(), parent_keys.columns, "anti").select(
        F.lit([table for table, _ in foreign_keys])[F.col("link")].alias("table_name"),
        F.lit([field.name for _, field in foreign_keys])[F.col("link")].alias(
            "column_name"
        ),
        "missing_id",
        "row_count",
    )


def _find_rule_violations(
    tables: Tables,
    rule_filter: Callable[[RowRule], bool],
    build_columns: Callable[[RowRule], list[Column]],
) -> DataFrame:
    """Return one record per row and selected rule it violates, scanning each table once."""
    violation_dfs = []
    for spec in get_table_specs(tables).values():
        rules = list(filter(rule_filter, constraints.build_row_rules(spec)))
        if rules:
            violation_structs = [
                F.when(rule.broken, F.struct(*build_columns(rule))) for rule in rules
            ]
            invalid_rows = tables[spec.name].where(
                constraints.any_of(rule.broken for rule in rules)
            )
            identifier_columns = map(F.expr, _row_identifier_exprs(spec, "row_id"))
            violation_dfs.append(
                invalid_rows.select(
                    *identifier_columns,
                    F.inline(F.array_compact(F.array(*violation_structs))),
                )
            )
    return union_all(violation_dfs).distinct()


def _row_identifier_exprs(spec: TableSpec, first_key_alias: str) -> list[str]:
    second_key_expr = spec.key[1] if spec.key_size > 1 else "CAST(NULL AS BIGINT)"
    return [
        f"'{spec.name}' AS table_name",
        f"{spec.key[0]} AS {first_key_alias}",
        f"{second_key_expr} AS second_id",
    ]
