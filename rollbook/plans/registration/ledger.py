"""Registration storage: a batch's decisions, enrollments and waitlist rows commit atomically."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import assign_ids
from rollbook.operators.portions import get_partition_count, rows_per_task
from rollbook.operators.skew import get_group_limit, skew_safe_join, split_hot_groups
from rollbook.plans.registration import keyed_state
from rollbook.plans.registration.allocation import (
    COURSE_COUNTS_TABLE,
    UNKNOWN_STUDENTS_TABLE,
    DEFAULT_POLICY,
    AllocationPolicy,
    allocate,
    answer_by_course,
    assign_request_outcomes,
    course_counts,
    winning_requests,
)
from rollbook.plans.reports.listings import count_rows_per_course
from rollbook.plans.reports.standard import course_registration_status
from rollbook.policy import REPORT_TIME
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC, id_column
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import (
    MAX_BROADCAST_IDS,
    Batch,
    Delivery,
    find_new_rows,
    written_ids,
)
from rollbook.sources.scratch import (
    compressed_scratch,
    get_materialized_count,
    materialize,
    materialize_with_metrics,
)
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_working_store,
)

log = logging.getLogger(__name__)

# Tables required for registration, mapped to the lookup key that a batch uses to read each.
BASE_TABLES = {
    "student": "student_id",
    "course": "course_id",
    "enrollment": "course_id",
    "waitlist": "course_id",
}

# One row per processed request. Duplicates share a request date, so they map to the same partition.
DECISIONS_TABLE = "registration_decision"
_REQUEST_DAY_LAYOUT = Layout.by_day("requested_at", "request_id")

# Write options for a large batch's decisions. Dictionary encoding is disabled because the ids and
# timestamps have high cardinality.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

# ``tables`` key for the request ``count`` per course. Only present for large batches.
_REQUEST_COUNTS_TABLE = "request_count"

# The outcome that inserts a row into each table, and the expressions for its non-key columns.
OUTCOME_BY_TABLE = {"enrollment": "ENROLLED", "waitlist": "WAITLISTED"}
_NEW_ROW_EXPRESSIONS = {
    "enrollment": ["NULL AS grade_id", "CAST(requested_at AS DATE) AS enrollment_date"],
    "waitlist": ["CAST(requested_at AS DATE) AS request_date", "priority"],
}


class _BatchDecisions(NamedTuple):
    """A batch's decisions, the accepted subset, and the number of rows ``added`` to each table."""

    decisions: DataFrame
    accepted: DataFrame
    added: dict[str, int]


def get_required_tables(terms: AllocationPolicy) -> list[str]:
    """Return the names of the tables required for registration under the given policy."""
    return (
        [*BASE_TABLES, "course_prerequisite"]
        if terms.require_prerequisites
        else [*BASE_TABLES]
    )


def apply_batch(
    store: Store,
    requests: DataFrame,
    batch_id: str,
    terms: AllocationPolicy = DEFAULT_POLICY,
    keep_refusals: bool = True,
) -> bool:
    """Process and commit a batch. Return False without changes if ``batch_id`` was already applied.

    To resume an interrupted run, replay all its batches in the same order.
    """
    if store.is_applied(batch_id):
        return False
    with store.transaction(batch_id):
        stage_batch(store, requests, batch_id, terms, keep_refusals)
    return True


@compressed_scratch()
def stage_batch(
    store: Store,
    requests: DataFrame,
    batch_id: str,
    terms: AllocationPolicy = DEFAULT_POLICY,
    keep_refusals: bool = True,
) -> None:
    """Write a batch's decisions and new rows. The caller must commit.

    Requests that already have a stored decision are skipped. New rows get their table's next
    consecutive ids, in processing order. If ``keep_refusals`` is False, only the decisions for
    accepted requests are stored.
    """
    id_range_layouts = set(keyed_state.LAYOUTS.values()) & set(map(store.layout, store))
    if keep_refusals or DECISIONS_TABLE in store:
        batch = Delivery.of(
            requests, "request_id", _get_decision_layout(store), *id_range_layouts
        )
        requests = find_new_rows(store, [DECISIONS_TABLE], batch, "request_id")
        # Per-course allocation reads the requests only once, so it skips materializing them again.
        if not (keep_refusals and _is_large_batch(batch, terms)):
            batch = Batch.written(requests, _REQUEST_DAY_LAYOUT, *id_range_layouts)
    else:
        batch = Batch.scanned(requests, *id_range_layouts)
    tables = _load_pruned_tables(store, batch, terms)
    if keep_refusals and _REQUEST_COUNTS_TABLE in tables:
        decisions, accepted, insert_counts = _decide_large_batch(
            store, tables, requests, terms
        )
        write_decisions = partial(_append_large_batch_decisions, store, batch)
    else:
        decisions, accepted, insert_counts = _decide_batch(
            store, tables, batch, terms, keep_refusals
        )
        write_decisions = partial(
            batch.append_to, store, DECISIONS_TABLE, layout=_REQUEST_DAY_LAYOUT
        )
    log.info(
        "Batch %s: %d requests add the rows %s", batch_id, batch.count, insert_counts
    )

    writes = [
        partial(
            _append_accepted_rows, store, batch, table, accepted, insert_counts[table]
        )
        for table in OUTCOME_BY_TABLE
    ]
    if keyed_state.are_summaries_current(store):
        writes.append(partial(keyed_state.count_in, store, batch, accepted))
    writes.append(
        partial(write_decisions, decisions.withColumn("batch_id", F.lit(batch_id)))
    )
    run_concurrently(store.spark, writes)


def register_and_report(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    batch_id: str = "initial",
    requests: DataFrame | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Idempotently commit a batch (by default the source's requests) and return the seat report."""
    tables = open_tables(spark, source)
    store = open_working_store(spark, tables, output_dir, [*BASE_TABLES, "semester"])
    requests = tables[REQUEST_SPEC.name] if requests is None else requests
    apply_batch(store, requests, batch_id, keep_refusals=False)
    return seats_and_waitlists(spark, store, as_of)


def register_enrollments(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    batch_id: str = "initial",
) -> DataFrame:
    """Commit the source's requests as one batch, and return the enrollment rows it added."""
    return _register_and_read_new_rows(
        spark, source, output_dir, batch_id, "enrollment"
    )


def register_waitlist(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    batch_id: str = "initial",
) -> DataFrame:
    """Commit the source's requests as one batch, and return the waitlist rows it added."""
    return _register_and_read_new_rows(spark, source, output_dir, batch_id, "waitlist")


def seats_and_waitlists(
    spark: SparkSession, source: Source, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build the post-batch report of each course's seats, waitlist length and registration status."""
    tables = open_tables(spark, source)
    count_cols = ["enrolled_count", "waitlist_count", "remaining_seats"]
    return (
        course_registration_status(spark, tables, as_of)
        .join(
            count_rows_per_course(tables["waitlist"], "waitlist_count"),
            "course_id",
            "left",
        )
        .fillna({"waitlist_count": 0})
        .select("course_id", *count_cols, "registration_status")
    )


def _is_large_batch(batch: Batch, terms: AllocationPolicy) -> bool:
    return (
        batch.count > rows_per_task(batch.rows.sparkSession)
        and not terms.require_prerequisites
    )


def _get_decision_layout(store: Store) -> Layout:
    return (
        store.layout(DECISIONS_TABLE)
        if DECISIONS_TABLE in store
        else _REQUEST_DAY_LAYOUT
    )


def _load_pruned_tables(store: Store, batch: Batch, terms: AllocationPolicy) -> Tables:
    """Prune the tables to a batch's students and courses where possible, to reduce shuffle volume."""
    if _is_large_batch(batch, terms):
        return _load_large_batch_tables(store, batch)
    if keyed_state.are_summaries_current(store):
        return keyed_state.load_batch_tables(store, batch, terms)
    if terms.require_prerequisites:
        return store
    return {
        name: batch.narrow(batch.read_touched(store, name), key)
        for name, key in BASE_TABLES.items()
    }


def _load_large_batch_tables(store: Store, batch: Batch) -> Tables:
    """Load a large batch's tables by joining on its distinct ids instead of on all its requests.

    This yields the batch's course counts and unknown student ids. Both are materialized so that
    Spark has their size statistics and can broadcast them when they are small.
    """
    request_counts = materialize(batch.rows.groupBy("course_id").count())

    def read_for_requested_courses(name: str) -> DataFrame:
        df = batch.read_touched(store, name)
        # Rows for other courses are harmless, so filtering them out is not worth a shuffle.
        if get_materialized_count(request_counts) > MAX_BROADCAST_IDS:
            return df
        return skew_safe_join(
            df, F.broadcast(request_counts.select("course_id")), "course_id", "semi"
        )

    registration_tables = {
        name: read_for_requested_courses(name) for name in OUTCOME_BY_TABLE
    }
    if keyed_state.are_summaries_current(store):
        count_sources = {
            COURSE_COUNTS_TABLE: read_for_requested_courses(keyed_state.COUNTS_TABLE)
        }
        student_table = keyed_state.STUDENT_IDS_TABLE
    else:
        count_sources = {
            **registration_tables,
            "course": read_for_requested_courses("course"),
        }
        student_table = "student"
    batch_students = batch.rows.select("student_id").distinct()
    unknown_students = batch_students.join(
        batch.read_touched(store, student_table), "student_id", "anti"
    )
    summary_jobs = [
        partial(materialize, course_counts(count_sources)),
        partial(written_ids, unknown_students),
    ]
    counts, unknown_students = run_concurrently(store.spark, summary_jobs)
    return registration_tables | {
        COURSE_COUNTS_TABLE: counts,
        UNKNOWN_STUDENTS_TABLE: unknown_students,
        _REQUEST_COUNTS_TABLE: request_counts,
    }


def _decide_batch(
    store: Store,
    tables: Tables,
    batch: Batch,
    terms: AllocationPolicy,
    keep_refusals: bool,
) -> _BatchDecisions:
    """Allocate a batch, assign ids to accepted requests, and add rejections if ``keep_refusals``."""
    allocate_fn = allocate if keep_refusals else winning_requests
    allocation, insert_counts = materialize_with_metrics(
        allocate_fn(tables, batch.rows, terms), **_accepted_count_columns()
    )
    accepted_requests = allocation.where(_is_accepted())
    decisions = accepted = _assign_accepted_ids(
        store,
        accepted_requests,
        insert_counts,
        terms,
        get_materialized_count(allocation),
    )
    if keep_refusals:
        rejected = assign_request_outcomes(batch.rows, allocation).where(
            ~_is_accepted()
        )
        decisions = accepted.unionByName(rejected, allowMissingColumns=True)
    return _BatchDecisions(decisions, accepted, insert_counts)


def _decide_large_batch(
    store: Store, tables: Tables, requests: DataFrame, terms: AllocationPolicy
) -> _BatchDecisions:
    """Compute all outcomes for a large batch, sorting only the accepted requests to assign ids.

    A global sort evaluates its input twice, first for sampling, so the outcomes are materialized
    beforehand. Accepted requests are also materialized separately if they are under half of the rows.
    """
    outcomes, insert_counts = materialize_with_metrics(
        _allocate_large_batch(tables, requests, terms), **_accepted_count_columns()
    )
    accepted_requests = outcomes.where(_is_accepted())
    if 2 * sum(insert_counts.values()) < get_materialized_count(outcomes):
        accepted_requests = materialize(accepted_requests)
    accepted = _assign_accepted_ids(
        store, accepted_requests, insert_counts, terms, at_most=None
    )
    rejected = outcomes.where(~_is_accepted()).withColumn("new_row_id", F.lit(None))
    return _BatchDecisions(
        accepted.unionByName(rejected.select(*accepted.columns)),
        accepted,
        insert_counts,
    )


def _assign_accepted_ids(
    store: Store,
    accepted_requests: DataFrame,
    insert_counts: dict[str, int],
    terms: AllocationPolicy,
    at_most: int | None,
) -> DataFrame:
    """Assign new row ids to accepted requests. ``at_most`` is passed to ``assign_ids``."""
    numbering_job = partial(
        assign_ids,
        accepted_requests,
        "n",
        ["outcome", *terms.order],
        0,
        at_most=at_most,
    )
    numbered_requests, *next_ids = run_concurrently(
        store.spark, [numbering_job, *_get_next_id_suppliers(store)]
    )
    return _add_row_ids(numbered_requests, insert_counts["enrollment"], *next_ids)


def _allocate_large_batch(
    tables: Tables, requests: DataFrame, terms: AllocationPolicy
) -> DataFrame:
    """Allocate requests per course, using the skew-safe path for courses too large for one task."""
    spark = requests.sparkSession
    request_counts = tables[_REQUEST_COUNTS_TABLE]
    existing_counts = tables[COURSE_COUNTS_TABLE].selectExpr(
        "course_id", "enrolled_count + waitlist_count"
    )
    row_counts = request_counts.union(existing_counts)
    is_hot = F.col("count") > get_group_limit(spark)
    count, any_hot = row_counts.agg(F.sum("count"), F.bool_or(is_hot)).first()
    num_partitions = min(
        get_partition_count(spark, count), get_materialized_count(request_counts)
    )
    if not any_hot:
        return answer_by_course(tables, requests, terms, num_partitions)

    hot_keys = written_ids(row_counts.where(is_hot).select("course_id").distinct())
    regular_tables = dict(tables)
    hot_tables = dict(tables)
    for name in (*OUTCOME_BY_TABLE, COURSE_COUNTS_TABLE):
        regular_tables[name], hot_tables[name] = split_hot_groups(
            tables[name], ["course_id"], hot_keys
        )
    requests, hot_requests = split_hot_groups(
        materialize(requests), ["course_id"], hot_keys
    )
    allocation = materialize(allocate(hot_tables, hot_requests, terms))
    rejected = assign_request_outcomes(hot_requests, allocation).where(~_is_accepted())
    return (
        answer_by_course(regular_tables, requests, terms, num_partitions)
        .unionByName(allocation.where(_is_accepted()))
        .unionByName(rejected, allowMissingColumns=True)
    )


def _append_large_batch_decisions(
    store: Store, batch: Batch, decisions: DataFrame
) -> None:
    """Append decisions without repartitioning, unless they span too many date partitions."""
    layout = _get_decision_layout(store)
    store.append(
        DECISIONS_TABLE,
        decisions,
        layout,
        batch.partitions.get(layout),
        _COMPRESSION_OPTIONS,
    )


def _is_accepted() -> Column:
    return F.col("outcome").isin(*OUTCOME_BY_TABLE.values())


def _accepted_count_columns() -> dict[str, Column]:
    return {
        table: F.expr(f"count_if(outcome = '{outcome}')")
        for table, outcome in OUTCOME_BY_TABLE.items()
    }


def _get_next_id_suppliers(store: Store) -> list[Callable[[], int]]:
    return [
        partial(store.next_id, table, id_column(table)) for table in OUTCOME_BY_TABLE
    ]


def _add_row_ids(
    numbered_requests: DataFrame,
    seats: int,
    next_enrollment_id: int,
    next_waitlist_id: int,
) -> DataFrame:
    """Add ``new_row_id``, the id of the row that each accepted request inserts.

    The requests are numbered in a single sort: ``seats`` enrollments first, then the waitlist rows.
    """
    row_id_sql = f"""CASE outcome WHEN 'ENROLLED' THEN n + {next_enrollment_id}
                              WHEN 'WAITLISTED' THEN n + {next_waitlist_id - seats} END AS new_row_id"""
    return numbered_requests.selectExpr(
        "request_id",
        *STUDENT_COURSE_KEY,
        "requested_at",
        "outcome",
        "priority",
        row_id_sql,
    )


def _append_accepted_rows(
    store: Store, batch: Batch, table: str, accepted: DataFrame, count: int
) -> None:
    """Append a table's new rows and record the max id, so later batches need not scan for it."""
    table_decisions = accepted.where(F.col("outcome") == OUTCOME_BY_TABLE[table])
    id_col = id_column(table)
    new_rows = table_decisions.selectExpr(
        f"new_row_id AS {id_col}", *STUDENT_COURSE_KEY, *_NEW_ROW_EXPRESSIONS[table]
    )
    max_id = store.highest(table, id_col)
    batch.append_to(store, table, new_rows)
    store.note_highest(table, id_col, (max_id or 0) + count if count else max_id)


def _register_and_read_new_rows(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None,
    batch_id: str,
    table: str,
) -> DataFrame:
    """Commit the source's requests, and read back a table's new rows with their request ids."""
    tables = open_tables(spark, source)
    store = open_working_store(spark, tables, output_dir, BASE_TABLES)
    apply_batch(store, tables[REQUEST_SPEC.name], batch_id, keep_refusals=False)
    id_col, *other_cols = store[table].columns
    batch_decisions = store[DECISIONS_TABLE].where(F.col("batch_id") == batch_id)
    table_decisions = batch_decisions.where(F.col("outcome") == OUTCOME_BY_TABLE[table])
    first_id = table_decisions.agg(F.min("new_row_id")).first()[0]
    recent_rows = store[table].where(F.col(id_col) >= F.lit(first_id))
    new_rows = recent_rows.join(
        table_decisions.selectExpr(f"new_row_id AS {id_col}", "request_id"), id_col
    )
    return new_rows.select(id_col, "request_id", *other_cols)
