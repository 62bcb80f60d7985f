"""Load a store from raw extracts: the full dataset, or only people, courses or the timetable."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.crypto import Cipher
from rollbook.operators import union_all
from rollbook.operators.conform import add_derived_columns, coerce_types
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.loading.extract import (
    LOADED,
    validate_extract,
    get_quarantined_rows,
    store_extract,
)
from rollbook.plans.loading.passwords import (
    select_person_columns,
    get_cipher,
    flag_decryption_matches,
)
from rollbook.schema import (
    EXTRACT_SPECS,
    PERSON_TABLES,
    STORED_SPECS,
    id_column,
    group_by_dependency_level,
)
from rollbook.session import run_per_table
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
    require_tables,
    create_summary_df,
)

LOAD_REPORT_TABLE = "load_report"
_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, copies_dropped bigint, rows_refused bigint,"
    " rows_stored bigint"
)


def rebuild_dataset(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Build all twelve tables from raw extracts, and return a report of row counts per extract.

    Parent tables load first and child tables are validated against the stored rows, so rejections
    cascade. The build overwrites the entire store, including registrations, in one commit.
    """
    return build_store(spark, source, output_dir, key)[LOAD_REPORT_TABLE]


def build_store(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
) -> Store:
    """Run the full load described in ``rebuild_dataset`` and return the store."""
    tables = open_tables(spark, source)
    cipher = get_cipher(spark, key, output_dir)
    require_tables(spark, tables, EXTRACT_SPECS)
    store = open_output_store(spark, output_dir)
    with store.transaction():
        store.start_over()
        validated_tables, load_counts = (
            _validate_extracts(spark, tables, EXTRACT_SPECS, cipher),
            {},
        )
        for table_names in group_by_dependency_level(EXTRACT_SPECS):
            load_counts |= run_per_table(
                spark,
                table_names,
                lambda name: store_extract(store, name, validated_tables[name], store),
            )
        stored_counts = run_per_table(
            spark, load_counts, lambda name: store[name].count()
        )
        report_rows = [
            (name, *load_counts[name], stored_counts[name]) for name in load_counts
        ]
        store.replace(
            LOAD_REPORT_TABLE, create_summary_df(spark, report_rows, _REPORT_SCHEMA)
        )
    return store


def load_people(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load students and instructors, and return each person's load status from the store.

    ``password_ok`` indicates whether the stored password decrypts to the one in the extract.
    """
    tables = open_tables(spark, source)
    cipher = get_cipher(spark, key, output_dir)
    store = _load_extracts(spark, tables, output_dir, PERSON_TABLES, cipher)

    def get_load_status(person_table: str) -> DataFrame:
        loaded_df = flag_decryption_matches(
            store[person_table],
            tables[person_table],
            person_table,
            cipher,
            "password_ok",
        )
        rejected_df = get_quarantined_rows(store, person_table).select(
            id_column(person_table), "status"
        )
        combined_df = loaded_df.withColumn("status", F.lit(LOADED)).unionByName(
            rejected_df, True
        )
        return select_person_columns(
            combined_df, person_table, "status", "full_name", "email", "password_ok"
        )

    return union_all(map(get_load_status, PERSON_TABLES))


def load_courses(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Load courses with their derived level, and return each one's load status from the store."""
    store = _load_extracts(spark, open_tables(spark, source), output_dir, ("course",))
    rejected_df = add_derived_columns(
        get_quarantined_rows(store, "course"), STORED_SPECS["course"]
    )
    combined_df = (
        store["course"].withColumn("status", F.lit(LOADED)).unionByName(rejected_df)
    )
    return combined_df.select(
        "course_id", "status", "course_name", "credits", "capacity", "course_level"
    )


def load_timetable(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Load meetings as typed slots and course-slot pairs, and return each meeting's status."""
    store = _load_extracts(
        spark, open_tables(spark, source), output_dir, ("course_schedule",)
    )
    loaded_df = skew_safe_join(
        store["course_schedule"], store["schedule"], "schedule_id"
    ).withColumns(
        {
            "schedule_id": F.coalesce("source_schedule_id", "schedule_id"),
            "status": F.lit(LOADED),
        }
    )
    rejected_df = coerce_types(
        get_quarantined_rows(store, "course_schedule"), STORED_SPECS["schedule"]
    )
    return rejected_df.unionByName(loaded_df.drop("source_schedule_id")).selectExpr(
        "course_id",
        "schedule_id",
        "status",
        "day_of_week",
        "start_time AS start_seconds",
        "end_time AS end_seconds",
    )


def stored_derived_values(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Load the tables that have derived columns, and list the values stored in those columns."""
    table_names = tuple(name for name, spec in STORED_SPECS.items() if spec.derived)
    cipher = get_cipher(spark, key, output_dir)
    store = _load_extracts(
        spark, open_tables(spark, source), output_dir, table_names, cipher
    )
    return union_all(
        store[name].selectExpr(
            f"'{name}' AS table_name",
            f"{id_column(name)} AS row_id",
            f"'{column}' AS column_name",
            f"{column} AS stored_value",
        )
        for name in table_names
        for column in STORED_SPECS[name].derived
    )


def _load_extracts(
    spark: SparkSession,
    tables: Tables,
    output_dir: Folder | None,
    table_names: tuple[str, ...],
    cipher: Cipher | None = None,
) -> Store:
    """Load and commit the given extracts, validating foreign keys against the raw parent tables."""
    require_tables(spark, tables, table_names)
    store = open_output_store(spark, output_dir)
    with store.transaction():
        validated_tables = _validate_extracts(spark, tables, table_names, cipher)
        run_per_table(
            spark,
            table_names,
            lambda name: store_extract(store, name, validated_tables[name], tables),
        )
    return store


def _validate_extracts(
    spark: SparkSession,
    tables: Tables,
    table_names: Iterable[str],
    cipher: Cipher | None,
) -> Tables:
    return run_per_table(
        spark, table_names, lambda name: validate_extract(name, tables[name], cipher)
    )
