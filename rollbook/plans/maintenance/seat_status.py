"""A materialized seat report, refreshed incrementally from new enrollment rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rules import is_registration_closed, registration_status
from rollbook.operators.skew import skew_safe_join
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch
from rollbook.sources.store import Store
from rollbook.sources.tables import Tables

SEAT_STATUS_TABLE = "seat_status"
SEAT_CHANGE_TABLE = "seat_status_change"

# Tracks each semester's end date and whether the report shows its courses as closed.
_TERM_TABLE = "seat_status_term"

_COURSE_LAYOUT = Layout.by_id_range("course_id")


def build_seat_status(
    store: Store, tables: Tables, enrollment_df: DataFrame | None, as_of: datetime
) -> None:
    """Rebuild and commit the full report, one row per course with a known semester."""
    report_df = skew_safe_join(
        tables["course"], tables["semester"], "semester_id"
    ).selectExpr(
        "course_id",
        "capacity",
        "end_date",
        "0L AS enrolled_count",
        "CAST(NULL AS DATE) AS last_enrollment_date",
    )
    if enrollment_df is not None:
        report_df = _increment_counts(report_df, _aggregate_by_course(enrollment_df))
    with store.transaction():
        store.drop(SEAT_STATUS_TABLE)
        store.upsert(
            SEAT_STATUS_TABLE,
            _add_status_columns(report_df, as_of),
            ["course_id"],
            _COURSE_LAYOUT,
        )
        store.replace(
            _TERM_TABLE,
            tables["semester"].select(
                "end_date", is_registration_closed(as_of).alias("closed")
            ),
        )


def refresh_seats(
    store: Store, incoming_df: DataFrame, as_of: datetime, batch_id: str
) -> DataFrame:
    """Apply a batch of new enrollments idempotently, and return the latest refresh's changes."""
    if not store.is_applied(f"{SEAT_STATUS_TABLE}/{batch_id}"):
        with store.transaction(f"{SEAT_STATUS_TABLE}/{batch_id}"):
            stage_refresh(store, incoming_df, as_of)
    return store[SEAT_CHANGE_TABLE].selectExpr(
        "course_id",
        "old_count",
        "enrolled_count AS new_count",
        "old_status",
        "registration_status AS new_status",
    )


def stage_refresh(store: Store, incoming_df: DataFrame, as_of: datetime) -> None:
    """Upsert the courses affected by new enrollments or the ``as_of`` time, without committing."""
    increment_batch = Batch.written(_aggregate_by_course(incoming_df), _COURSE_LAYOUT)
    existing_df = increment_batch.read_touched(store, SEAT_STATUS_TABLE, "course_id")
    changed_terms_df = store[_TERM_TABLE].where(
        F.col("closed") != is_registration_closed(as_of)
    )
    if not changed_terms_df.isEmpty():
        term_courses_df = store.read(
            SEAT_STATUS_TABLE,
            choose=lambda df: skew_safe_join(df, changed_terms_df, "end_date", "semi"),
        )
        existing_df = existing_df.unionByName(term_courses_df).distinct()
        store.replace(
            _TERM_TABLE,
            store[_TERM_TABLE].withColumn("closed", is_registration_closed(as_of)),
        )
    before_df = existing_df.selectExpr(
        "*", "enrolled_count AS old_count", "registration_status AS old_status"
    )
    changed_df = _add_status_columns(
        _increment_counts(before_df, increment_batch.rows), as_of
    ).where("enrolled_count <> old_count OR registration_status <> old_status")
    change_batch = Batch.written(changed_df, _COURSE_LAYOUT)
    updates_df = change_batch.rows.select(*existing_df.columns)
    writes = [
        partial(store.replace, SEAT_CHANGE_TABLE, change_batch.rows),
        partial(
            change_batch.upsert_to, store, SEAT_STATUS_TABLE, updates_df, ["course_id"]
        ),
    ]
    run_concurrently(store.spark, writes)


def _aggregate_by_course(enrollment_df: DataFrame) -> DataFrame:
    return enrollment_df.groupBy("course_id").agg(
        F.count("*").alias("added"), F.max("enrollment_date").alias("latest")
    )


def _increment_counts(report_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    updated_columns = {
        "enrolled_count": F.expr("enrolled_count + coalesce(added, 0)"),
        "last_enrollment_date": F.greatest("last_enrollment_date", "latest"),
    }
    return (
        report_df.join(increments_df, "course_id", "left")
        .withColumns(updated_columns)
        .drop("added", "latest")
    )


def _add_status_columns(report_df: DataFrame, as_of: datetime) -> DataFrame:
    return report_df.withColumns(
        {
            "remaining_seats": F.expr("capacity - enrolled_count"),
            "registration_status": registration_status(as_of),
        }
    )
