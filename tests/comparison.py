"""Helpers for comparing a job's output with a DuckDB query over the same dataset."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.schema import EXTRACT_SPECS, REQUEST_SPEC


def run_sql(dataset_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in [*EXTRACT_SPECS, REQUEST_SPEC.name]:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(dataset_dir: Path | str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return as_rows(run_sql(dataset_dir, sql))


def as_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, dataset_dir: Path | str, sql: str) -> int:
    """Assert equal column names, types and rows, ignoring row order. Return the row count."""
    return assert_same_table(df.toArrow(), run_sql(dataset_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> int:
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        as_rows(table),
        key=lambda row: repr([row[index] for index in non_float_indices]),
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
