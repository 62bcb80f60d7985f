"""Move long-inactive students and their related rows from the live tables to archive tables.

Student, enrollment and waitlist rows move in one atomic commit across six tables, so readers never
see an orphaned row, or a row that is both live and archived or missing from both.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.loading.passwords import get_cipher, store_encrypted
from rollbook.policy import ARCHIVE_BEFORE
from rollbook.schema import REQUEST_SPEC
from rollbook.session import run_per_table, run_concurrently
from rollbook.sources.scratch import materialize_counted, short_lived_scratch
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
)

log = logging.getLogger(__name__)

# Maps each live table to its archive table.
ARCHIVE_TABLES = {
    name: f"{name}_archive" for name in ("student", "enrollment", "waitlist")
}


def archive_departed_students(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    cutoff: date = ARCHIVE_BEFORE,
    key: bytes | None = None,
) -> DataFrame:
    """Archive students last active before the cutoff, and return every student's archive status.

    Live tables missing from the store are imported from the source, unvalidated but with encrypted
    passwords. Archiving repeats until no students qualify, which happens by the second pass.
    """
    tables = open_tables(spark, source)
    store = open_output_store(spark, output_dir)

    def import_table(name: str) -> None:
        if "password_text" in tables[name].columns:
            store_encrypted(
                store, name, tables[name], get_cipher(spark, key, output_dir)
            )
        else:
            store.replace(name, tables[name])

    if missing_tables := [name for name in ARCHIVE_TABLES if name not in store]:
        with store.transaction():
            run_per_table(spark, missing_tables, import_table)
    while archived_count := archive_inactive_students(store, tables, cutoff):
        log.info(
            "Archived %d students who were last active before %s",
            archived_count,
            cutoff,
        )
    return get_archive_status(store, tables)


def archive_inactive_students(
    store: Store, tables: Tables, cutoff: date = ARCHIVE_BEFORE
) -> int:
    """Archive live students last active before the cutoff, commit, and return their count.

    ``tables`` provides requests, courses and semesters. Students with no activity date stay live,
    as do rows with a null or unknown student. If no students qualify, the store is unchanged.
    """
    with short_lived_scratch(store.spark):
        activity_df = _get_activity_dates(
            store["enrollment"], store["waitlist"], tables
        )
        last_active_df = activity_df.groupBy("student_id").agg(
            F.max("day").alias("day")
        )
        inactive_df = last_active_df.where(F.col("day") < cutoff).join(
            store["student"], "student_id", "semi"
        )
        inactive_ids_df, count = materialize_counted(inactive_df.select("student_id"))
        if count:
            with store.transaction():
                run_per_table(
                    store.spark,
                    ARCHIVE_TABLES,
                    partial(_archive_rows, store, inactive_ids_df),
                )
    return count


def get_archive_status(store: Store, tables: Tables) -> DataFrame:
    """Return each stored student's last_active, archived, live_rows and archived_rows."""

    def union_with_archive(name: str) -> DataFrame:
        table_names = [
            table for table in (name, ARCHIVE_TABLES[name]) if table in store
        ]
        return union_all(
            store[table].withColumn("archived", F.lit(table != name))
            for table in table_names
        )

    students_df, enrollment_df, waitlist_df = map(union_with_archive, ARCHIVE_TABLES)
    totals_df = (
        _get_activity_dates(enrollment_df, waitlist_df, tables)
        .groupBy("student_id")
        .agg(
            F.max("day").alias("last_active"),
            F.expr("count_if(NOT archived) AS live_rows"),
            F.expr("count_if(archived) AS archived_rows"),
        )
    )
    return (
        students_df.join(totals_df, "student_id", "left")
        .fillna(0, ["live_rows", "archived_rows"])
        .select("student_id", "last_active", "archived", "live_rows", "archived_rows")
    )


def _get_activity_dates(
    enrollment_df: DataFrame, waitlist_df: DataFrame, tables: Tables
) -> DataFrame:
    """Union enrollment, waitlist and request rows, each with its last activity date as ``day``."""
    end_dates_df = (
        tables["course"]
        .join(tables["semester"], "semester_id")
        .select("course_id", "end_date")
    )
    enrollment_dates_df = skew_safe_join(
        enrollment_df, end_dates_df, "course_id", "left"
    )
    requests_df = tables[REQUEST_SPEC.name].selectExpr(
        "student_id", "date(requested_at) AS day"
    )
    return (
        enrollment_dates_df.withColumn("day", F.greatest("enrollment_date", "end_date"))
        .unionByName(
            waitlist_df.withColumn("day", F.col("request_date")),
            allowMissingColumns=True,
        )
        .unionByName(requests_df, allowMissingColumns=True)
    )


def _archive_rows(store: Store, departed: DataFrame, name: str) -> None:
    to_archive_df, retained_df = (
        skew_safe_join(store[name], departed, "student_id", how)
        for how in ("semi", "anti")
    )
    writes = [
        partial(store.append, ARCHIVE_TABLES[name], to_archive_df),
        partial(store.replace, name, retained_df, store.layout(name)),
    ]
    run_concurrently(store.spark, writes)
