"""Roll the catalog over to the next academic year by copying semesters and courses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import constraints
from rollbook.operators.conform import add_derived_columns
from rollbook.operators.ordered import assign_ids
from rollbook.operators.skew import skew_safe_join
from rollbook.schema import STORED_SPECS, id_column
from rollbook.session import run_per_table
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder, Source, Tables, open_working_store

# Audit table with one result row per source course and rollover.
ROLLOVER_TABLE = "catalog_rollover"

_COURSE_SPEC = STORED_SPECS["course"]
_TABLES = (
    "semester",
    "course",
    "department",
    "instructor",
    "course_schedule",
    "course_prerequisite",
)


def roll_over_catalog(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    first_start: date = date(2026, 7, 1),
    last_start: date = date(2027, 6, 30),
    shift_days: int = 364,
) -> DataFrame:
    """Copy the semesters that start in a date range, with their courses, slots and prerequisites.

    Dates are shifted by ``shift_days``, which preserves weekdays by default, and new ids are
    assigned in source id order. Copied prerequisites are remapped to their new ids, and unknown
    ones are dropped. Courses that violate a constraint are reported but not copied. All rows are
    committed atomically, and rerunning the same rollover is a no-op.
    """
    store = open_working_store(spark, source, output_dir, _TABLES)
    rollover_id = f"{ROLLOVER_TABLE}/{first_start}/{last_start}/{shift_days}"
    if not store.is_applied(rollover_id):
        with store.transaction(rollover_id):
            semesters_df = store["semester"].where(
                F.col("start_date").between(first_start, last_start)
            )
            courses_df = skew_safe_join(
                store["course"], semesters_df, "semester_id", "semi"
            )
            rows_by_table = _build_rollover_rows(
                store, semesters_df, courses_df, shift_days
            )
            report_df = _build_report(
                courses_df,
                rows_by_table["course"],
                _append_and_read_back(store, rows_by_table),
            )
            store.append(
                ROLLOVER_TABLE, report_df.withColumn("rollover", F.lit(rollover_id))
            )
    return (
        store[ROLLOVER_TABLE].where(F.col("rollover") == rollover_id).drop("rollover")
    )


def _build_rollover_rows(
    store: Store, semesters_df: DataFrame, courses_df: DataFrame, shift_days: int
) -> Tables:
    """Return the new rows by table. Semesters and courses also include their ``old_id``."""
    shifted_dates = {
        column: F.date_add(column, shift_days) for column in ("start_date", "end_date")
    }
    new_semesters_df = _assign_new_ids(
        store, "semester", semesters_df.withColumns(shifted_dates)
    )
    violation = constraints.first_violation(constraints.build_row_rules(_COURSE_SPEC))
    flagged_df = constraints.flag_orphans(
        courses_df.where(violation.isNull()), _COURSE_SPEC, store, "orphan"
    )
    remapped_df = _remap_foreign_key(
        flagged_df.where("NOT orphan"), "semester_id", new_semesters_df, "semester_id"
    )
    new_courses_df = _assign_new_ids(
        store, "course", add_derived_columns(remapped_df, _COURSE_SPEC)
    )

    def copy_child_rows(table: str) -> DataFrame:
        return _remap_foreign_key(
            store[table], "course_id", new_courses_df, "course_id"
        ).distinct()

    prerequisite_col = "prerequisite_course_id"
    known_ids_df = store["course"].select(F.col("course_id").alias(prerequisite_col))
    prerequisites_df = skew_safe_join(
        copy_child_rows("course_prerequisite"), known_ids_df, prerequisite_col, "semi"
    )
    return {
        "semester": new_semesters_df,
        "course": new_courses_df,
        "course_schedule": copy_child_rows("course_schedule"),
        "course_prerequisite": _remap_foreign_key(
            prerequisites_df, prerequisite_col, new_courses_df, "course_id", "left"
        ),
    }


def _assign_new_ids(store: Store, table: str, df: DataFrame) -> DataFrame:
    primary_key = id_column(table)
    return assign_ids(
        df.withColumnRenamed(primary_key, "old_id"),
        primary_key,
        ["old_id"],
        store.next_id(table, primary_key),
    )


def _remap_foreign_key(
    df: DataFrame,
    foreign_key: str,
    mapping_df: DataFrame,
    primary_key: str,
    how: str = "inner",
) -> DataFrame:
    """Remap a foreign key from source row ids to the ids of their copies."""
    joined_df = skew_safe_join(
        df,
        mapping_df.select("old_id", primary_key).toDF(foreign_key, "new_id"),
        foreign_key,
        how,
    )
    return joined_df.withColumn(foreign_key, F.coalesce("new_id", foreign_key)).drop(
        "new_id"
    )


def _append_and_read_back(store: Store, rows_by_table: Tables) -> Tables:
    """Append the rows to their tables, and read back only the appended rows."""
    evolved_schema = add_derived_columns(store["course"], _COURSE_SPEC).schema
    if evolved_schema.names != store.schema("course").names:
        store.link("course", evolved_schema, store.paths("course"))

    def append_rows(table: str) -> DataFrame:
        existing_paths = set(store.paths(table))
        store.append(table, rows_by_table[table])
        return store.read_folders(
            table, [path for path in store.paths(table) if path not in existing_paths]
        )

    return run_per_table(store.spark, rows_by_table, append_rows)


def _build_report(
    source_courses_df: DataFrame, new_courses_df: DataFrame, appended_rows: Tables
) -> DataFrame:
    details_df = skew_safe_join(
        appended_rows["course"], appended_rows["semester"], "semester_id"
    )
    array_sources = {
        "schedule_ids": appended_rows["course_schedule"].select(
            "course_id", "schedule_id"
        ),
        "prerequisite_ids": appended_rows["course_prerequisite"],
    }
    for column, pairs_df in array_sources.items():
        ids_df = pairs_df.groupBy("course_id").agg(
            F.collect_set(pairs_df.columns[1]).alias(column)
        )
        sorted_ids = F.sort_array(F.coalesce(column, F.array()))
        details_df = details_df.join(ids_df, "course_id", "left").withColumn(
            column, sorted_ids
        )
    mapped_df = details_df.join(
        new_courses_df.select("course_id", "old_id"), "course_id"
    )
    return (
        source_courses_df.selectExpr("course_id AS old_id")
        .join(mapped_df, "old_id", "left")
        .selectExpr(
            "old_id AS source_course_id",
            "course_id IS NOT NULL AS copied",
            "course_id",
            "semester_id",
            "start_date",
            *array_sources,
        )
    )
