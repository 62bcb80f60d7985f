"""Open a dataset from a folder of raw extracts, a store or a dict of DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.schema import (
    EXTRACT_SPECS,
    REQUEST_SPEC,
    REVIEW_SPEC,
    STORED_SPECS,
    TableSpec,
)
from rollbook.session import run_per_table
from rollbook.sources.files import SharedPath
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.store import Store

Folder = str | PathLike
Tables = Mapping[str, DataFrame]
Source = Folder | Tables

_FILE_SPECS = {
    **EXTRACT_SPECS,
    REQUEST_SPEC.name: REQUEST_SPEC,
    REVIEW_SPEC.name: REVIEW_SPEC,
}


class SchemaError(ValueError):
    """A required table or column is missing."""


class ExtractTables(Mapping[str, DataFrame]):
    """A folder of ``<table>.parquet`` files or directories, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(_FILE_SPECS[name].ddl).parquet(
                self.path(name)
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return (
            name in _FILE_SPECS
            and SharedPath(self.spark, self.path(str(name))).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in _FILE_SPECS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def columns_on_file(self, name: str) -> list[str]:
        """Return the columns present in a table's files, regardless of its declared schema."""
        return self.spark.read.parquet(self.path(name)).columns


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a dataset's tables by name. No rows are read until a table is used."""
    if isinstance(source, Mapping):
        return source
    store = Store(spark, source)
    return store if store.version else ExtractTables(spark, source)


def scan_table(
    spark: SparkSession, source: Source, name: str = "enrollment"
) -> DataFrame:
    """Read a whole table with its declared schema, failing if a column is missing."""
    tables = open_tables(spark, source)
    require_tables(spark, tables, [name])
    return tables[name]


def read_with_schema(spark: SparkSession, path: Folder, spec: TableSpec) -> DataFrame:
    """Read Parquet files with a declared schema, failing if a column is missing."""
    actual_columns = spark.read.parquet(str(path)).columns
    missing_columns = [
        column for column in spec.columns if column not in actual_columns
    ]
    if missing_columns:
        raise SchemaError(f"{path} lacks {', '.join(missing_columns)}")
    return spark.read.schema(spec.ddl).parquet(str(path))


def get_table_specs(tables: Tables) -> dict[str, TableSpec]:
    """Return a dataset's table specs. Only a loaded dataset has a ``schedule`` table."""
    return STORED_SPECS if "schedule" in tables else EXTRACT_SPECS


def require_tables(
    spark: SparkSession, tables: Tables, table_names: Iterable[str]
) -> None:
    """Raise ``SchemaError`` for missing tables, or missing columns that would read as all null."""
    specs = {**_FILE_SPECS, **get_table_specs(tables)}

    def find_schema_error(name: str) -> str | None:
        if name not in tables:
            return f"table {name} is missing"
        is_extract = isinstance(tables, ExtractTables)
        actual_columns = (
            tables.columns_on_file(name) if is_extract else tables[name].columns
        )
        expected_columns = specs[name].columns if name in specs else []
        missing_columns = [
            column for column in expected_columns if column not in actual_columns
        ]
        return (
            f"table {name} lacks {', '.join(missing_columns)}"
            if missing_columns
            else None
        )

    errors = [
        error
        for error in run_per_table(spark, table_names, find_schema_error).values()
        if error
    ]
    if errors:
        raise SchemaError(f"The data set is incomplete: {'; '.join(errors)}")


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def open_output_store(spark: SparkSession, output_dir: Folder | None) -> Store:
    """Open a job's output store. Without ``output_dir``, the job is a dry run in scratch space."""
    return Store(spark, output_dir or new_scratch_path(spark))


def open_working_store(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None,
    table_names: Iterable[str],
) -> Store:
    """Open the store that a job updates, initializing any missing named tables from ``source``.

    Tables that are already on disk are linked, not copied, so their files must stay in place.
    Others are copied without the plaintext password column.
    """
    store = open_output_store(spark, output_dir)
    tables = open_tables(spark, source)
    missing_from_store = [name for name in table_names if name not in store]
    if missing_from_source := [
        name for name in missing_from_store if name not in tables
    ]:
        raise SchemaError(
            f"Neither the store nor its source has {', '.join(missing_from_source)}"
        )
    for name in missing_from_store:
        if isinstance(tables, ExtractTables):
            store.link(
                name, StructType.fromDDL(_FILE_SPECS[name].ddl), [tables.path(name)]
            )
        elif isinstance(tables, Store):
            store.link(name, tables.schema(name), tables.paths(name))
        else:
            store.replace(name, tables[name].drop("password_text"))
    if missing_from_store:
        store.commit()
    return store
