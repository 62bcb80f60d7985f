"""Read-only reports on request eligibility and the outcomes of a registration run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import top_n_by_capacity
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.plans.registration.allocation import (
    ELIGIBLE_CONDITION,
    DEFAULT_POLICY,
    AllocationPolicy,
    get_existing_pairs,
    get_max_capacity,
    get_max_queue_position,
    check_eligibility,
    allocate_seats,
    winning_requests,
)
from rollbook.plans.reports.listings import count_by_course
from rollbook.plans.timetable.meetings import find_student_time_conflicts
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, Tables, open_tables


def request_pair_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each distinct request's student is enrolled in or waitlisted for the course."""
    tables = open_tables(spark, source)
    flagged_requests = skew_safe_join(
        _get_distinct_requests(tables),
        get_existing_pairs(tables),
        STUDENT_COURSE_KEY,
        "left",
    )
    return flagged_requests.fillna({"is_enrolled": False, "is_waitlisted": False})


def request_capacities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct request with its course's capacity (null if unknown) and current counts."""
    tables = open_tables(spark, source)
    return _add_course_counts(tables, _get_distinct_requests(tables))


def request_precheck(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current eligibility flags, capacity and course counts for each distinct request."""
    tables = open_tables(spark, source)
    flagged_requests = request_pair_flags(spark, tables)
    flagged_requests = flag_matches(
        flagged_requests, tables["student"], ["student_id"], "student_known"
    )
    return _add_course_counts(tables, flagged_requests).drop(*STUDENT_COURSE_KEY)


def registration_demand_report(
    spark: SparkSession, source: Source, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize a run per course: students enrolled, waitlisted and rejected for lack of capacity.

    Each student is counted once per course, regardless of retries. The counts depend only on queue
    length. Ordering is needed only for ``filled_at``, the time at which the last seat was taken.
    """
    tables = open_tables(spark, source)
    requests = tables[REQUEST_SPEC.name]
    time_col = terms.order_by
    request_counts = requests.groupBy("course_id").agg(
        F.count_distinct("request_id").alias("requests")
    )
    checked_pairs = check_eligibility(
        tables,
        requests.groupBy(*STUDENT_COURSE_KEY).agg(F.min(time_col).alias(time_col)),
        terms,
    )
    eligible_pairs = materialize(
        checked_pairs.where("refusal IS NULL").select(
            *STUDENT_COURSE_KEY, time_col, "seats", "places"
        )
    )
    queue_lengths = eligible_pairs.groupBy("course_id", "seats", "places").agg(
        F.count("*").alias("students")
    )
    outcome_counts = queue_lengths.selectExpr(
        "course_id",
        "least(students, seats) AS newly_enrolled",
        "least(greatest(students - seats, 0), places) AS newly_waitlisted",
        "greatest(students - seats - places, 0) AS turned_away",
    )
    seat_candidates = eligible_pairs.where("seats > 0")
    order_cols = [time_col, "student_id"]
    enrolled_pairs = top_n_by_capacity(
        seat_candidates,
        ["course_id"],
        order_cols,
        F.col("seats"),
        get_max_capacity(tables),
    )
    fill_times = enrolled_pairs.where("place = seats").selectExpr(
        "course_id", f"{time_col} AS filled_at"
    )
    report = tables["course"].select("course_id")
    for metrics in (request_counts, outcome_counts, fill_times):
        report = report.join(metrics, "course_id", "left")
    return report.fillna(0)


def late_request_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs whose outcome changes when ranked by arrival time instead of request time.

    Eligibility is checked once per pair. Each pair is then ranked within its course once per
    timestamp column.
    """
    tables = open_tables(spark, source)
    time_cols = {
        "outcome_by_request": "requested_at",
        "outcome_by_arrival": "received_at",
    }
    earliest_request_exprs = [
        f"min(struct({index} AS clock, {time_col} AS time, request_id))"
        for index, time_col in enumerate(time_cols.values())
    ]
    pairs = (
        tables[REQUEST_SPEC.name]
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(F.expr(f"array({', '.join(earliest_request_exprs)}) AS turns"))
    )
    eligible_pairs = (
        check_eligibility(tables, pairs, DEFAULT_POLICY)
        .where(ELIGIBLE_CONDITION)
        .selectExpr("*", "inline(turns)")
    )
    max_position = get_max_queue_position(tables, DEFAULT_POLICY)
    allocation = allocate_seats(
        eligible_pairs, ["course_id", "clock"], ["time", "request_id"], max_position
    )
    outcome_exprs = [
        F.expr(f"""CASE any(outcome = 'ENROLLED') FILTER (WHERE clock = {index})
                    WHEN true THEN 'ENROLLED' WHEN false THEN 'WAITLISTED' ELSE 'REJECTED_FULL'
                END AS {name}""") for index, name in enumerate(time_cols)
    ]
    pair_outcomes = allocation.groupBy("course_id", "student_id").agg(*outcome_exprs)
    return pair_outcomes.where("outcome_by_request <> outcome_by_arrival")


def registration_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requests whose new enrollment overlaps in time with another of the student's courses.

    Registration does not check the timetable, so these students need a warning. If two new
    enrollments conflict with each other, both are listed.
    """
    tables = open_tables(spark, source)
    accepted = winning_requests(tables, tables[REQUEST_SPEC.name])
    new_enrollments = materialize(
        accepted.where("outcome = 'ENROLLED'").select("request_id", *STUDENT_COURSE_KEY)
    )
    existing_enrollments = skew_safe_join(
        tables["enrollment"],
        new_enrollments.select("student_id").distinct(),
        "student_id",
        "semi",
    )
    updated_tables = {
        **tables,
        "enrollment": existing_enrollments.select(*STUDENT_COURSE_KEY).unionByName(
            new_enrollments.select(*STUDENT_COURSE_KEY)
        ),
    }
    conflicts = find_student_time_conflicts(spark, updated_tables).selectExpr(
        "student_id",
        "stack(2, course_id_a, course_id_b, course_id_b, course_id_a) AS (course_id, clashes_with)",
        "overlap_seconds",
    )
    return skew_safe_join(conflicts, new_enrollments, STUDENT_COURSE_KEY).select(
        "request_id", *conflicts.columns
    )


def _get_distinct_requests(tables: Tables) -> DataFrame:
    return (
        tables[REQUEST_SPEC.name].select("request_id", *STUDENT_COURSE_KEY).distinct()
    )


def _add_course_counts(tables: Tables, requests: DataFrame) -> DataFrame:
    counts = count_by_course(requests.sparkSession, tables)
    course_stats = (
        tables["course"]
        .select("course_id", "capacity")
        .join(counts, "course_id", "full")
    )
    enriched_requests = skew_safe_join(requests, course_stats, "course_id", "left")
    return enriched_requests.fillna({"enrolled_count": 0, "waitlist_count": 0})
