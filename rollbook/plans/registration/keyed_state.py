"""Registration state laid out for efficient lookups by key.

Each decision involves one course and one student. Enrollments and waitlists are therefore sorted by
course and then by student, counts are precomputed per course, and student ids are stored sorted. A
batch pushes its ids down into the table scans and reads only a few pages per course, regardless of
the total number of courses or the size of the requested ones.

The counts are committed with each batch. If another job modifies one of their source tables, they
are stale and ignored until ``prepare`` runs again.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.registration.allocation import (
    COURSE_COUNTS_TABLE,
    KNOWN_STUDENTS_TABLE,
    DEFAULT_POLICY,
    AllocationPolicy,
    course_counts,
    known_students,
)
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.session import run_per_table
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch
from rollbook.sources.store import Store
from rollbook.sources.tables import Tables

COUNTS_TABLE = "registration_count"
STUDENT_IDS_TABLE = "registration_student"

LAYOUTS = {
    "enrollment": Layout.by_id_range("course_id", "student_id"),
    "waitlist": Layout.by_id_range("course_id", "student_id"),
    "course_prerequisite": Layout.by_id_range("course_id"),
    COUNTS_TABLE: Layout.by_id_range("course_id"),
    STUDENT_IDS_TABLE: Layout.by_id_range("student_id"),
}


class _SummarySpec(NamedTuple):
    rests_on: tuple[str, ...]
    work_out: Callable[[Tables], DataFrame]


_SUMMARIES = {
    COUNTS_TABLE: _SummarySpec(("course", "enrollment", "waitlist"), course_counts),
    STUDENT_IDS_TABLE: _SummarySpec(("student",), known_students),
}


def are_summaries_current(store: Store) -> bool:
    """Return whether all summary tables exist and are up to date with their source tables."""
    return not any(_is_stale(store, name) for name in _SUMMARIES)


def prepare(store: Store, terms: AllocationPolicy = DEFAULT_POLICY) -> None:
    """Sort the tables and recompute the summaries where needed. The caller must commit."""
    unsorted_tables = {
        name: store[name] for name in _find_unsorted_tables(store, terms)
    }
    summaries = {
        name: spec.work_out(store)
        for name, spec in _SUMMARIES.items()
        if _is_stale(store, name) or unsorted_tables.keys() & spec.rests_on
    }
    _rewrite_tables(store, unsorted_tables | summaries)


def load_batch_tables(store: Store, batch: Batch, terms: AllocationPolicy) -> Tables:
    """Load the course counts, student ids and existing student-course pairs that a batch needs.

    If prerequisites are required, also load its students' enrollments in the prerequisite courses.
    """
    tables = {
        COURSE_COUNTS_TABLE: batch.narrow(
            batch.read_touched(store, COUNTS_TABLE), "course_id"
        ),
        KNOWN_STUDENTS_TABLE: batch.narrow(
            batch.read_touched(store, STUDENT_IDS_TABLE), "student_id"
        ),
        "enrollment": batch.read_touched(store, "enrollment", *STUDENT_COURSE_KEY),
        "waitlist": batch.read_touched(store, "waitlist", *STUDENT_COURSE_KEY),
    }
    if terms.require_prerequisites:
        prerequisites = batch.read_touched(store, "course_prerequisite", "course_id")
        prerequisite_ids = prerequisites.selectExpr(
            "prerequisite_course_id AS course_id"
        ).distinct()
        prerequisite_batch = Batch.written(prerequisite_ids, LAYOUTS["enrollment"])
        prerequisite_enrollments = prerequisite_batch.read_touched(
            store, "enrollment", "course_id"
        )
        student_enrollments = batch.matching(prerequisite_enrollments, "student_id")
        tables["course_prerequisite"] = prerequisites
        tables["enrollment"] = tables["enrollment"].unionByName(student_enrollments)
    return tables


def count_in(store: Store, batch: Batch, accepted: DataFrame) -> None:
    """Append a batch's per-course enrollment and waitlist deltas to the counts table."""
    count_deltas = accepted.groupBy("course_id").agg(
        F.expr("count_if(outcome = 'ENROLLED') AS enrolled_count"),
        F.expr("count_if(outcome = 'WAITLISTED') AS waitlist_count"),
    )
    batch.append_to(
        store, COUNTS_TABLE, count_deltas.withColumn("capacity", F.lit(None))
    )


def _is_stale(store: Store, name: str) -> bool:
    if name not in store or store.layout(name) != LAYOUTS[name]:
        return True
    return store.changed_in(name) < max(
        map(store.changed_in, _SUMMARIES[name].rests_on)
    )


def _find_unsorted_tables(store: Store, terms: AllocationPolicy) -> list[str]:
    names = ["enrollment", "waitlist"] + [
        "course_prerequisite"
    ] * terms.require_prerequisites
    return [name for name in names if store.layout(name) != LAYOUTS[name]]


def _rewrite_tables(store: Store, tables: Tables) -> None:
    run_per_table(
        store.spark,
        tables,
        lambda name: store.replace(name, tables[name], LAYOUTS[name]),
    )
