"""Streaming jobs that maintain seat status, student GPA and waitlist conversion from enrollments."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators import union_all
from rollbook.operators.intervals import join_points_to_intervals
from rollbook.operators.pairs import large_groups
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.academics.grades import counting_rows, grade_average, scored_totals
from rollbook.plans.maintenance.seat_status import (
    SEAT_STATUS_TABLE,
    build_seat_status,
    stage_refresh,
)
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch
from rollbook.sources.revisions import TOMBSTONE_COLUMN
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder, Tables
from rollbook.streaming.runner import Trigger, start_stream

STUDENT_GPA_TABLE = "student_gpa"
CONVERSION_TABLE = "waitlist_conversion"
_GPA_POSTING_TABLE = "student_gpa_posting"
_CONVERSION_ENTRY_TABLE = "waitlist_conversion_entry"

_STUDENT_LAYOUT = Layout.by_id_range("student_id")
_CONVERSION_KEY = ["waitlist_id", "enrollment_id", "student_id"]


def start_seat_status(
    enrollments: DataFrame,
    tables: Tables,
    store_dir: Folder,
    trigger: Trigger = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Incrementally update ``seat_status``, initializing it with empty courses if it is missing.

    If ``as_of`` is omitted, each micro-batch uses the current time.
    """
    store = Store(enrollments.sparkSession, store_dir)
    if SEAT_STATUS_TABLE not in store:
        build_seat_status(store, tables, None, as_of or datetime.now())

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        stage_refresh(store, batch_df, as_of or datetime.now())

    return start_stream(
        enrollments, store_dir, SEAT_STATUS_TABLE, process_batch, trigger
    )


def start_student_gpa(
    enrollments: DataFrame, tables: Tables, store_dir: Folder, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update ``student_gpa``.

    The highest enrollment id per student and course is used, regardless of arrival order. Grade
    postings are append-only, and each student in a batch is recomputed from their postings.
    """

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        incoming = Batch.written(counting_rows(batch_df), _STUDENT_LAYOUT)
        postings = incoming.rows
        if _GPA_POSTING_TABLE in store:
            existing = incoming.read_touched(store, _GPA_POSTING_TABLE, "student_id")
            postings = counting_rows(existing.unionByName(postings))
        postings = skew_safe_join(postings, tables["course"], "course_id", "left")
        totals = scored_totals(tables, postings, ["student_id"])
        gpa = grade_average(F.col("points"), F.col("scored_credits"))
        student_gpas = totals.withColumn("gpa", gpa).drop("points")
        writes = [
            partial(
                incoming.append_to,
                store,
                _GPA_POSTING_TABLE,
                incoming.rows,
                _STUDENT_LAYOUT,
            ),
            partial(
                incoming.upsert_to,
                store,
                STUDENT_GPA_TABLE,
                student_gpas,
                ["student_id"],
            ),
        ]
        run_concurrently(store.spark, writes)

    return start_stream(
        enrollments, store_dir, STUDENT_GPA_TABLE, process_batch, trigger
    )


def start_waitlist_conversion(
    waitlist: DataFrame,
    enrollments: DataFrame,
    store_dir: Folder,
    trigger: Trigger = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Join waitlist rows to enrollments in the next ``within_days`` days, by student and course.

    Either side may arrive first. ``waitlist_conversion`` holds every match. An unmatched waitlist
    row is stored with null enrollment columns until its first match arrives.
    """
    waitlist_events = waitlist.selectExpr(
        "waitlist_id", *STUDENT_COURSE_KEY, "unix_date(request_date) AS day"
    )
    enrollment_events = enrollments.selectExpr(
        "enrollment_id", *STUDENT_COURSE_KEY, "unix_date(enrollment_date) AS day"
    )
    events = waitlist_events.unionByName(
        enrollment_events, allowMissingColumns=True
    ).dropna(subset=[*STUDENT_COURSE_KEY, "day"])

    def process_batch(store: Store, batch_df: DataFrame, _: int) -> None:
        incoming = Batch.written(batch_df, _STUDENT_LAYOUT)
        existing = (
            incoming.read_touched(store, _CONVERSION_ENTRY_TABLE, *STUDENT_COURSE_KEY)
            if _CONVERSION_ENTRY_TABLE in store
            else incoming.rows.limit(0)
        )
        combined = existing.unionByName(incoming.rows)
        match = partial(
            _match_waitlist_to_enrollments,
            within_days=within_days,
            large=large_groups(combined, STUDENT_COURSE_KEY),
        )
        new_waitlist_matches = materialize(match(incoming.rows, combined))
        old_waitlist_matches = materialize(match(existing, incoming.rows))
        new_waitlist = incoming.rows.dropna(subset="waitlist_id").drop("day")
        unmatched = new_waitlist.join(
            new_waitlist_matches.select("waitlist_id").distinct(), "waitlist_id", "anti"
        )
        inserts = union_all([new_waitlist_matches, old_waitlist_matches]).unionByName(
            unmatched, True
        )
        tombstones = old_waitlist_matches.selectExpr(
            "waitlist_id", *STUDENT_COURSE_KEY, f"true AS {TOMBSTONE_COLUMN}"
        ).distinct()
        changes = inserts.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            tombstones, True
        )
        writes = [
            partial(
                incoming.append_to,
                store,
                _CONVERSION_ENTRY_TABLE,
                incoming.rows,
                _STUDENT_LAYOUT,
            ),
            partial(
                incoming.upsert_to, store, CONVERSION_TABLE, changes, _CONVERSION_KEY
            ),
        ]
        run_concurrently(store.spark, writes)

    return start_stream(events, store_dir, CONVERSION_TABLE, process_batch, trigger)


def _match_waitlist_to_enrollments(
    waiting: DataFrame, seated: DataFrame, within_days: int, large: DataFrame | None
) -> DataFrame:
    waitlist = waiting.selectExpr(
        "waitlist_id", *STUDENT_COURSE_KEY, "day AS since"
    ).dropna()
    enrollments = seated.select("enrollment_id", *STUDENT_COURSE_KEY, "day").dropna()
    interval_days = within_days + 1
    interval = (F.col("since"), F.col("since") + interval_days)
    matched = join_points_to_intervals(
        enrollments,
        waitlist,
        STUDENT_COURSE_KEY,
        F.col("day"),
        interval,
        interval_days,
        large,
    )
    return matched.selectExpr(
        "waitlist_id",
        "enrollment_id",
        *STUDENT_COURSE_KEY,
        "day - since AS days_waited",
    )
