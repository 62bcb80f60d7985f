"""Batch seat allocation, equivalent to processing the requests sequentially.

Requests never free a seat or affect another course, so no iteration is needed. Only the earliest
request per student-course pair can be accepted. These requests are ranked per course: available
seats are filled first, then available waitlist slots, and the remainder are rejected. The outcome
of a retry is derived from the earliest request for its pair.

The steps are ``deduplicate_requests``, ``check_eligibility``, ``allocate_seats`` and
``assign_request_outcomes``. Only the top N rows of a queue are sorted in a single partition, so any
skew across courses is tolerated. For courses that fit in one task, ``answer_by_course`` runs all
the steps in a single shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.ordered import top_n_by_capacity
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.plans.curriculum.prerequisites import get_direct_prerequisites
from rollbook.policy import WAITLIST_LIMIT
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC
from rollbook.sources.tables import Source, Tables, open_tables

# Student-facing message for each outcome, listed in evaluation order.
MESSAGES = {
    "ALREADY_ENROLLED": "Already enrolled in the course.",
    "ALREADY_WAITLISTED": "Already on the waitlist for this course.",
    "COURSE_NOT_FOUND": "Course not found",
    "STUDENT_NOT_FOUND": "Student not found",
    "MISSING_PREREQUISITE": "A prerequisite of this course has not been taken.",
    "ENROLLED": "Successfully enrolled in the course.",
    "WAITLISTED": "Course is full; you have been added to the waitlist.",
    "REJECTED_FULL": "Course and waitlist are both full. Registration failed.",
}


@dataclass(frozen=True)
class AllocationPolicy:
    """Allocation settings. Requests are ranked by the ``order_by`` timestamp, then by request id."""

    order_by: str = "requested_at"
    waitlist_limit: int = WAITLIST_LIMIT
    require_prerequisites: bool = False

    def __post_init__(self) -> None:
        if self.waitlist_limit < 0:
            raise ValueError("A waitlist cannot have fewer than 0 places")

    @property
    def order(self) -> list[str]:
        """Return the sort columns used to rank requests."""
        return [self.order_by, "request_id"]


DEFAULT_POLICY = AllocationPolicy()

# Optional ``tables`` keys for passing precomputed ``course_counts`` and ``known_students``.
COURSE_COUNTS_TABLE = "course_count"
KNOWN_STUDENTS_TABLE = "known_student"

# Alternative to passing the known students: the distinct unknown student ids in the requests.
UNKNOWN_STUDENTS_TABLE = "unknown_student"

# Matches eligible pairs whose course has a seat or waitlist slot available.
ELIGIBLE_CONDITION = "refusal IS NULL AND (seats > 0 OR places > 0)"

_REJECTION_REASON_SQL = """CASE WHEN is_enrolled THEN 'ALREADY_ENROLLED'
                   WHEN is_waitlisted THEN 'ALREADY_WAITLISTED'
                   WHEN seats IS NULL THEN 'COURSE_NOT_FOUND'
                   WHEN is_unknown THEN 'STUDENT_NOT_FOUND'
                   WHEN unprepared THEN 'MISSING_PREREQUISITE' END AS refusal"""


def register_batch(
    spark: SparkSession, source: Source, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each distinct request's outcome, message and waitlist priority without storing them."""
    tables = open_tables(spark, source)
    requests = tables[REQUEST_SPEC.name]
    distinct_requests = requests.select(
        "request_id", *STUDENT_COURSE_KEY, "requested_at"
    ).distinct()
    return assign_request_outcomes(
        distinct_requests, allocate(tables, requests, terms)
    ).select(
        "request_id",
        *STUDENT_COURSE_KEY,
        "requested_at",
        "outcome",
        outcome_message().alias("message"),
        "priority",
    )


def outcome_message(outcome_col: str = "outcome") -> Column:
    """Map an outcome column to its student-facing message."""
    messages = F.create_map(
        *(F.lit(text) for entry in MESSAGES.items() for text in entry)
    )
    return messages[F.col(outcome_col)]


def register_with_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """Return request outcomes, rejecting students who never enrolled in a direct prerequisite."""
    decisions = register_batch(
        spark, source, AllocationPolicy(require_prerequisites=True)
    )
    return decisions.select("request_id", *STUDENT_COURSE_KEY, "outcome")


def winning_requests(
    tables: Tables, requests: DataFrame, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the enrolled and waitlisted requests, with their ``outcome`` and ``priority``."""
    earliest_requests = deduplicate_requests(requests, terms)
    eligible_requests = check_eligibility(tables, earliest_requests, terms).where(
        ELIGIBLE_CONDITION
    )
    allocation = allocate_seats(
        eligible_requests,
        ["course_id"],
        terms.order,
        get_max_queue_position(tables, terms),
    )
    return allocation.select(*earliest_requests.columns, "outcome", "priority")


def allocate(
    tables: Tables, requests: DataFrame, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the accepted requests and the earliest request for each ineligible pair.

    Pairs rejected because both the course and its waitlist are full are omitted.
    """
    earliest_requests = deduplicate_requests(requests, terms)
    # Rank each ineligible pair in its own group, so it is retained without consuming capacity.
    ineligible_group_key = F.expr("IF(refusal IS NULL, NULL, request_id)")
    checked_requests = check_eligibility(tables, earliest_requests, terms).withColumn(
        "apart", ineligible_group_key
    )
    allocation = allocate_seats(
        checked_requests,
        ["course_id", "apart"],
        terms.order,
        get_max_queue_position(tables, terms),
    )
    return allocation.select(*earliest_requests.columns, "outcome", "priority")


def deduplicate_requests(requests: DataFrame, terms: AllocationPolicy) -> DataFrame:
    """Return the earliest request for each student-course pair.

    Partial aggregation collapses duplicates and retries before the shuffle, so a student who polls
    a course is reduced to one row.
    """
    sort_key = F.struct(*dict.fromkeys([*terms.order, "requested_at"]))
    return (
        requests.groupBy(*STUDENT_COURSE_KEY)
        .agg(F.min(sort_key).alias("first"))
        .select(*STUDENT_COURSE_KEY, "first.*")
    )


def get_max_capacity(tables: Tables) -> int:
    """Return the largest course capacity, at least 1. Extracts may exceed the capacity limit."""
    courses = tables[COURSE_COUNTS_TABLE if COURSE_COUNTS_TABLE in tables else "course"]
    largest_course = (
        courses.where("capacity > 0")
        .select("capacity")
        .orderBy(F.desc("capacity"))
        .first()
    )
    return largest_course.capacity if largest_course else 1


def get_max_queue_position(tables: Tables, terms: AllocationPolicy) -> int:
    """Return an upper bound on the queue position of an accepted request, across all courses."""
    return get_max_capacity(tables) + terms.waitlist_limit


def check_eligibility(
    tables: Tables, pairs: DataFrame, terms: AllocationPolicy
) -> DataFrame:
    """Add pre-allocation eligibility and capacity columns to distinct student-course pairs.

    The columns are ``refusal`` (the rejection reason, null if eligible) and the course's available
    ``seats``, available waitlist slots (``places``) and ``waitlist_count``.
    """
    remaining_capacity = _get_remaining_capacity(tables, terms)
    flagged_pairs = pairs.join(get_existing_pairs(tables), STUDENT_COURSE_KEY, "left")
    if terms.require_prerequisites:
        flagged_pairs = flag_matches(
            flagged_pairs,
            _find_pairs_missing_prerequisites(
                tables, pairs.select(*STUDENT_COURSE_KEY)
            ),
            STUDENT_COURSE_KEY,
            "unprepared",
        )
    else:
        flagged_pairs = flagged_pairs.withColumn("unprepared", F.lit(False))
    return skew_safe_join(
        _flag_unknown_students(tables, flagged_pairs),
        remaining_capacity,
        "course_id",
        "left",
    ).selectExpr(
        *pairs.columns,
        *remaining_capacity.drop("course_id").columns,
        _REJECTION_REASON_SQL,
    )


def allocate_seats(
    checked_pairs: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    max_position: int,
) -> DataFrame:
    """Add ``outcome`` and ``priority`` to eligibility-checked pairs, dropping those over capacity.

    Pairs are ranked within ``partition_cols``. ``max_position`` is from ``get_max_queue_position``.
    """
    group_capacity = F.expr("IF(refusal IS NULL, seats + places, 1)")
    return top_n_by_capacity(
        checked_pairs, partition_cols, order_cols, group_capacity, max_position
    ).selectExpr(
        "*",
        "coalesce(refusal, IF(place <= seats, 'ENROLLED', 'WAITLISTED')) AS outcome",
        """CASE WHEN refusal IS NULL AND place > seats
                THEN CAST(waitlist_count + place - seats AS INT) END AS priority""",
    )


def assign_request_outcomes(requests: DataFrame, allocation: DataFrame) -> DataFrame:
    """Derive each distinct request's ``outcome`` and ``priority`` from its pair's allocation."""
    pair_outcomes = allocation.selectExpr(
        *STUDENT_COURSE_KEY, "request_id AS first_id", "outcome", "priority"
    )
    return skew_safe_join(
        requests, pair_outcomes, STUDENT_COURSE_KEY, "left", match_nulls=True
    ).selectExpr(
        "request_id",
        *STUDENT_COURSE_KEY,
        "requested_at",
        """CASE WHEN first_id IS NULL THEN 'REJECTED_FULL'
                WHEN request_id = first_id THEN outcome
                WHEN outcome = 'ENROLLED' THEN 'ALREADY_ENROLLED'
                WHEN outcome = 'WAITLISTED' THEN 'ALREADY_WAITLISTED'
                ELSE outcome END AS outcome""",
        "IF(request_id = first_id, priority, NULL) AS priority",
    )


def answer_by_course(
    tables: Tables, requests: DataFrame, terms: AllocationPolicy, tasks: int
) -> DataFrame:
    """Assign ``outcome`` and ``priority`` to distinct requests, shuffling them only once.

    Requests and existing rows are repartitioned by course into ``tasks`` partitions, so no course
    may be a hot key. Each course is processed independently, so prerequisite checks are unsupported.
    """
    if terms.require_prerequisites:
        raise ValueError("Prerequisites cannot be checked course by course")
    columns = list(
        dict.fromkeys(
            ["request_id", *STUDENT_COURSE_KEY, "requested_at", terms.order_by]
        )
    )
    flagged_requests = _flag_unknown_students(tables, requests.select(*columns))
    combined_rows = flagged_requests.unionByName(
        _union_enrollment_and_waitlist(tables).dropna(), allowMissingColumns=True
    )
    # Within a pair, enrollments sort first, then waitlist entries, then requests from earliest to latest.
    pair_window = Window.partitionBy("course_id", "student_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pair_window = pair_window.orderBy(F.desc_nulls_last("seated"), *terms.order)
    first_value_cols = {
        "is_enrolled": "seated",
        "first_at": terms.order_by,
        "first_id": "request_id",
    }
    remaining_capacity = (
        _get_remaining_capacity(tables, terms)
        .repartition(tasks, "course_id")
        .hint("merge")
    )
    checked_requests = (
        combined_rows.repartition(tasks, "course_id")
        .withColumns(
            {
                name: F.first(column).over(pair_window)
                for name, column in first_value_cols.items()
            }
        )
        .where("seated IS NULL")
        .withColumns(
            {"is_waitlisted": ~F.col("is_enrolled"), "unprepared": F.lit(False)}
        )
        .join(remaining_capacity, "course_id", "left")
        .selectExpr(
            *columns,
            "first_at",
            "first_id",
            "seats",
            "places",
            "waitlist_count",
            _REJECTION_REASON_SQL,
        )
    )
    # Retries get the same rank as the earliest request for their pair.
    queue_window = Window.partitionBy("course_id", "refusal").orderBy(
        "first_at", "first_id"
    )
    decisions = checked_requests.withColumn(
        "place", F.dense_rank().over(queue_window)
    ).selectExpr(
        "*",
        """CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN place > seats + places THEN 'REJECTED_FULL'
                WHEN request_id <=> first_id THEN IF(place <= seats, 'ENROLLED', 'WAITLISTED')
                ELSE IF(place <= seats, 'ALREADY_ENROLLED', 'ALREADY_WAITLISTED') END AS outcome""",
    )
    priority_sql = (
        "IF(outcome = 'WAITLISTED', CAST(waitlist_count + place - seats AS INT), NULL)"
    )
    return decisions.selectExpr(*columns, "outcome", f"{priority_sql} AS priority")


def course_counts(tables: Tables) -> DataFrame:
    """Return the capacity, ``enrolled_count`` and ``waitlist_count`` for each course id."""
    if COURSE_COUNTS_TABLE in tables:
        partial_counts = tables[COURSE_COUNTS_TABLE]
    else:
        partial_counts = (
            tables["course"]
            .selectExpr(
                "course_id", "capacity", "0 AS enrolled_count", "0 AS waitlist_count"
            )
            .union(tables["enrollment"].selectExpr("course_id", "NULL", "1", "0"))
            .union(tables["waitlist"].selectExpr("course_id", "NULL", "0", "1"))
        )
    sums = (F.sum(name).alias(name) for name in ("enrolled_count", "waitlist_count"))
    return partial_counts.groupBy("course_id").agg(
        F.max("capacity").alias("capacity"), *sums
    )


def known_students(tables: Tables) -> DataFrame:
    """Return the distinct student ids."""
    if KNOWN_STUDENTS_TABLE in tables:
        return tables[KNOWN_STUDENTS_TABLE]
    return tables["student"].select("student_id").distinct()


def get_existing_pairs(tables: Tables) -> DataFrame:
    """Return the distinct stored student-course pairs, with ``is_enrolled`` and ``is_waitlisted``."""
    return (
        _union_enrollment_and_waitlist(tables)
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.expr("any(seated) AS is_enrolled"),
            F.expr("any(NOT seated) AS is_waitlisted"),
        )
    )


def _union_enrollment_and_waitlist(tables: Tables) -> DataFrame:
    enrollments = tables["enrollment"].selectExpr(*STUDENT_COURSE_KEY, "true AS seated")
    return enrollments.unionByName(
        tables["waitlist"].selectExpr(*STUDENT_COURSE_KEY, "false AS seated")
    )


def _get_remaining_capacity(tables: Tables, terms: AllocationPolicy) -> DataFrame:
    return (
        course_counts(tables)
        .dropna(subset="capacity")
        .selectExpr(
            "course_id",
            "greatest(capacity - enrolled_count, 0) AS seats",
            f"greatest({terms.waitlist_limit} - waitlist_count, 0) AS places",
            "waitlist_count",
        )
    )


def _flag_unknown_students(tables: Tables, df: DataFrame) -> DataFrame:
    if UNKNOWN_STUDENTS_TABLE in tables:
        unknown_students = tables[UNKNOWN_STUDENTS_TABLE]
        return flag_matches(
            df, unknown_students, ["student_id"], "is_unknown", match_nulls=True
        )
    students = known_students(tables).withColumn("known", F.lit(True))
    return skew_safe_join(df, students, "student_id", "left").withColumn(
        "is_unknown", F.isnull("known")
    )


def _find_pairs_missing_prerequisites(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Return the pairs whose student lacks an enrollment in at least one course prerequisite.

    Students with fewer enrollments than the course has prerequisites are identified from the counts
    alone, which avoids join fan-out for courses with very many prerequisites.
    """
    prerequisites = get_direct_prerequisites(tables)
    enrollments = tables["enrollment"]
    prerequisite_counts = prerequisites.groupBy("course_id").agg(
        F.count("*").alias("needed")
    )
    enrollment_counts = enrollments.groupBy("student_id").agg(
        F.count("*").alias("owned")
    )
    pairs_with_counts = skew_safe_join(
        skew_safe_join(pairs, prerequisite_counts, "course_id"),
        enrollment_counts,
        "student_id",
        "left",
    )
    too_few_enrollments = F.expr("needed > coalesce(owned, 0)")
    missing_prerequisites = skew_safe_join(
        skew_safe_join(
            pairs_with_counts.where(~too_few_enrollments), prerequisites, "course_id"
        ),
        enrollments.selectExpr(
            "student_id", "course_id AS prerequisite_course_id"
        ).distinct(),
        ["student_id", "prerequisite_course_id"],
        "anti",
    )
    return (
        pairs_with_counts.where(too_few_enrollments)
        .select(*STUDENT_COURSE_KEY)
        .unionByName(missing_prerequisites.select(*STUDENT_COURSE_KEY))
    )
