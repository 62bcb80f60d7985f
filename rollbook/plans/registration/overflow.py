"""Offer available seats in other sections to students rejected from a full course.

A subject's sections are the courses with the same department, semester and name, ignoring case
and leading or trailing spaces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.rules import is_valid_capacity
from rollbook.functions.text import normalize_text
from rollbook.operators import union_all
from rollbook.operators.ordered import (
    first_row_per_group,
    add_row_number,
    add_running_total,
)
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.registration.allocation import (
    DEFAULT_POLICY,
    AllocationPolicy,
    deduplicate_requests,
    get_max_queue_position,
    check_eligibility,
    allocate_seats,
)
from rollbook.plans.reports.listings import count_rows_per_course
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, open_tables

_SUBJECT_KEY = ["department_id", "semester_id", "name"]


def overflow_seat_offers(
    spark: SparkSession, source: Source, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Match students an allocation run would reject to available seats in other sections.

    Students are ranked by their first rejected request for the subject, and sections fill in id
    order, so all offers can be accepted without overbooking. A seat is available if it is not
    claimed by an enrolled or waitlisted student of the section. Students enrolled or waitlisted in
    any section of the subject get no offer. Nothing is committed.
    """
    tables = open_tables(spark, source)
    requests = deduplicate_requests(tables[REQUEST_SPEC.name], terms)
    eligible = materialize(
        check_eligibility(tables, requests, terms).where("refusal IS NULL")
    )
    allocated = allocate_seats(
        eligible, ["course_id"], terms.order, get_max_queue_position(tables, terms)
    )
    claim_dfs = [
        tables["enrollment"],
        tables["waitlist"],
        materialize(allocated.select(*STUDENT_COURSE_KEY)),
    ]
    claims = union_all(df.select(*STUDENT_COURSE_KEY) for df in claim_dfs)
    sections = (
        tables["course"]
        .withColumn("name", normalize_text("course_name"))
        .dropna(subset=_SUBJECT_KEY)
    )

    students = _rank_unplaced_students(eligible, claims, sections, terms.order)
    return students.join(
        _rank_spare_seats(sections, claims), [*_SUBJECT_KEY, "turn"]
    ).select("request_id", *STUDENT_COURSE_KEY, "offered_course_id")


def _rank_unplaced_students(
    requests: DataFrame, claims: DataFrame, sections: DataFrame, order_by: list[str]
) -> DataFrame:
    """Rank (as ``turn``) each subject's requesters who have no seat or waitlist entry in it."""
    subjects = sections.select("course_id", *_SUBJECT_KEY)
    student_subject_key = ["student_id", *_SUBJECT_KEY]
    placed = (
        skew_safe_join(claims, subjects, "course_id")
        .select(*student_subject_key)
        .distinct()
    )
    unplaced = skew_safe_join(
        skew_safe_join(requests, subjects, "course_id"),
        placed,
        student_subject_key,
        "anti",
    )
    return add_row_number(
        materialize(first_row_per_group(unplaced, student_subject_key, order_by)),
        _SUBJECT_KEY,
        order_by,
        "turn",
    )


def _rank_spare_seats(sections: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank (as ``turn``) each subject's available seats, skipping sections of invalid capacity."""
    open_sections = (
        sections.where(is_valid_capacity())
        .join(count_rows_per_course(claims, "claimed"), "course_id", "left")
        .withColumn("spare", F.expr("capacity - coalesce(claimed, 0)"))
        .where("spare > 0")
    )
    running_totals = add_running_total(
        open_sections, _SUBJECT_KEY, ["course_id"], F.col("spare"), "last", sections
    )
    return running_totals.selectExpr(
        *_SUBJECT_KEY,
        "course_id AS offered_course_id",
        "explode(sequence(last - spare + 1, last)) AS turn",
    )
