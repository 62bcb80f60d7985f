"""Streaming registration traffic metrics: sliding windows per department and student sessions."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.clock import (
    MICROS_PER_MINUTE,
    floor_to_multiple,
    micros_between,
    to_micros,
)
from rollbook.operators import union_all
from rollbook.operators.portions import rows_per_task
from rollbook.operators.skew import skew_safe_join
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch, Delivery, find_new_rows
from rollbook.sources.revisions import compute_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder, Tables
from rollbook.streaming.intake import REQUEST_DAY_LAYOUT
from rollbook.streaming.runner import Trigger, start_stream

WINDOW_TABLE = "request_window"
SESSION_TABLE = "request_session"
_SESSION_COURSE_TABLE = "request_session_course"

_WINDOW_DAY_LAYOUT = Layout.by_day("window_start")
_SESSION_END_DAY_LAYOUT = Layout.by_day("session_end")
_REACH_DAY_LAYOUT = Layout.by_day("reach")
_WINDOW_KEY = ["window_start", "department_id"]
_SESSION_KEY = ["student_id", "session_start", "session_end"]


def start_windows(
    requests: DataFrame,
    tables: Tables,
    store_dir: Folder,
    trigger: Trigger = None,
    late_after_minutes: int = 10,
) -> StreamingQuery:
    """Count on-time and late requests per department in 1-hour windows sliding every 30 minutes.

    A late request is added to its event-time windows, however old they are.
    """

    def sum_by_window(*counts: DataFrame) -> DataFrame:
        by_window = union_all(counts).groupBy(*_WINDOW_KEY)
        return by_window.agg(
            *(F.sum(name).alias(name) for name in ("on_time_requests", "late_requests"))
        )

    def process_batch(store: Store, batch: Batch) -> None:
        is_late = (
            micros_between("requested_at", "received_at")
            > late_after_minutes * MICROS_PER_MINUTE
        )
        increments = skew_safe_join(
            batch.rows, tables["course"], "course_id", "left"
        ).select(
            F.window("requested_at", "1 hour", "30 minutes").start.alias(
                "window_start"
            ),
            "department_id",
            (~is_late).cast("int").alias("on_time_requests"),
            is_late.cast("int").alias("late_requests"),
        )
        batch_counts = Batch.written(sum_by_window(increments), _WINDOW_DAY_LAYOUT)
        totals = batch_counts.rows
        if WINDOW_TABLE in store:
            existing = batch_counts.read_touched(store, WINDOW_TABLE, "window_start")
            totals = sum_by_window(
                totals,
                skew_safe_join(existing, totals, _WINDOW_KEY, "semi", match_nulls=True),
            )
        batch_counts.upsert_to(store, WINDOW_TABLE, totals, _WINDOW_KEY)

    return _start_deduplicated_stream(
        requests, store_dir, "windows", process_batch, trigger
    )


def start_sessions(
    requests: DataFrame,
    store_dir: Folder,
    trigger: Trigger = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each student's requests, splitting on inactivity longer than ``gap_minutes``.

    A late request is added to its session and may merge two. Sessions are partitioned by end day,
    so partitions more than one gap older than a batch's earliest request are pruned. In the rest,
    only sessions ending no earlier than one gap before their student's first new request are
    recomputed, and only changed sessions are written.
    """

    def process_batch(store: Store, batch: Batch) -> None:
        partial_sessions = batch.rows.dropna(subset="student_id").selectExpr(
            *STUDENT_COURSE_KEY,
            "requested_at AS session_start",
            "requested_at AS session_end",
            "1L AS requests",
        )
        existing, days = partial_sessions.limit(0), []
        if batch.count and _SESSION_COURSE_TABLE in store:
            existing, days = _find_mergeable_sessions(
                store, partial_sessions, timedelta(minutes=gap_minutes)
            )
        merged = materialize(
            _merge_sessions(
                existing.unionByName(partial_sessions), gap_minutes * MICROS_PER_MINUTE
            )
        )
        days = {*days, *batch.partitions[REQUEST_DAY_LAYOUT]}
        upsert = partial(store.upsert, layout=_SESSION_END_DAY_LAYOUT, partitions=days)
        writes = [
            partial(
                upsert,
                _SESSION_COURSE_TABLE,
                compute_changes(existing, merged),
                [*_SESSION_KEY, "course_id"],
            ),
            partial(
                upsert,
                SESSION_TABLE,
                compute_changes(
                    _summarize_sessions(existing), _summarize_sessions(merged)
                ),
                _SESSION_KEY,
            ),
        ]
        run_concurrently(store.spark, writes)

    return _start_deduplicated_stream(
        requests, store_dir, "sessions", process_batch, trigger
    )


def _start_deduplicated_stream(
    requests: DataFrame,
    store_dir: Folder,
    name: str,
    process_batch: Callable[[Store, Batch], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch after deduplicating requests across the stream."""
    seen_table = f"{name}_seen"

    def deduplicate_and_process(store: Store, batch_df: DataFrame, _: int) -> None:
        delivery = Delivery.of(batch_df, "request_id", REQUEST_DAY_LAYOUT)
        new_requests = find_new_rows(store, [seen_table], delivery, "request_id")
        # A large delivery is deduplicated without shuffling its rows, so one write is enough.
        if delivery.count > rows_per_task(store.spark):
            batch = Batch(new_requests, delivery.count, delivery.partitions)
        else:
            batch = Batch.written(new_requests, REQUEST_DAY_LAYOUT)
        request_ids = batch.rows.select("request_id", "requested_at")
        append_seen_ids = partial(
            batch.append_to, store, seen_table, request_ids, REQUEST_DAY_LAYOUT
        )
        run_concurrently(
            store.spark, [append_seen_ids, partial(process_batch, store, batch)]
        )

    return start_stream(requests, store_dir, name, deduplicate_and_process, trigger)


def _find_mergeable_sessions(
    store: Store, partial_sessions: DataFrame, gap: timedelta
) -> tuple[DataFrame, list[str]]:
    """Return stored sessions that may merge with the new ones, and the day partitions scanned.

    A session that ended more than ``gap`` before its student's first new request cannot change.
    """
    cutoffs = partial_sessions.groupBy("student_id").agg(
        (F.min("session_start") - F.lit(gap)).alias("reach")
    )
    cutoff_batch = Batch.written(cutoffs, _REACH_DAY_LAYOUT)
    first_day = min(cutoff_batch.partitions[_REACH_DAY_LAYOUT], default=None)
    days = [
        day
        for day in store.folders(_SESSION_COURSE_TABLE)
        if first_day and day >= first_day
    ]

    def filter_mergeable(sessions: DataFrame) -> DataFrame:
        is_mergeable = F.expr("session_end >= reach")
        return cutoff_batch.matching(
            sessions, "student_id", where=is_mergeable, is_sorted=False
        )

    return materialize(store.read(_SESSION_COURSE_TABLE, days, filter_mergeable)), days


def _merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial sessions at most ``gap_micros`` apart into one row per session and course.

    Partial sessions starting in the same gap-sized time bucket always merge. They are aggregated
    first, so the per-student window sees one row per bucket, even for students who poll heavily.
    """
    partial_sessions = partial_sessions.withColumn(
        "cell", floor_to_multiple(to_micros("session_start"), gap_micros)
    )
    student_window = Window.partitionBy("student_id").orderBy("cell")
    previous_end = F.max("last").over(
        student_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        partial_sessions.groupBy("student_id", "cell")
        .agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
        .withColumn("continues", micros_between(previous_end, "first") <= gap_micros)
        .withColumn(
            "session_start",
            F.expr("max(IF(continues, NULL, first))").over(student_window),
        )
        .withColumn(
            "session_end", F.max("last").over(Window.partitionBy(*_SESSION_KEY[:2]))
        )
    )
    sessionized = skew_safe_join(
        partial_sessions.drop("session_start", "session_end"),
        buckets,
        ["student_id", "cell"],
    )
    return sessionized.groupBy(*_SESSION_KEY, "course_id").agg(
        F.sum("requests").alias("requests")
    )


def _summarize_sessions(session_courses: DataFrame) -> DataFrame:
    return session_courses.groupBy(*_SESSION_KEY).agg(
        F.sum("requests").alias("requests"),
        F.count("course_id").alias("distinct_courses"),
    )
