"""Resolve timetable conflicts by rescheduling a small number of meetings.

This is a local search. Each iteration applies every move that does not conflict with a
higher-priority one. Only the moves are persisted: the current timetable is the original with those
moves applied. Times are seconds since Monday 00:00. The ``diary`` column identifies a calendar: one
instructor's semester, or a single course if it has no instructor. Array columns hold one entry per
time slot, so their size is bounded by the slots in a week rather than by data volume.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import SECONDS_PER_DAY, weekday_name
from rollbook.operators.ordered import assign_ids, first_row_per_group, next_id
from rollbook.operators.skew import (
    flag_matches,
    skew_safe_join,
    split_hot_groups,
    repartition_across_tasks,
)
from rollbook.plans.timetable.exams import (
    STUDENT_SEMESTER_KEY,
    find_heavy_course_loads,
    get_semester_enrollments,
    shared_students,
)
from rollbook.plans.timetable.meetings import materialize_weekly_meetings
from rollbook.sources.scratch import materialize, materialize_counted
from rollbook.sources.tables import Source, Tables, open_tables

_MEETING_KEY = ["course_id", "schedule_id"]
_INTERVAL_COLUMNS = ["begins", "ends"]


class _CoEnrollment(NamedTuple):
    """Co-enrollment data, split into two representations that yield equivalent counts.

    Most students are aggregated into ``shared_students`` per (``course_id``, ``other_id``) pair.
    Accounts with hundreds of courses in a semester would generate too many pairs, so they are kept
    as individual enrollment rows in ``overloaded``.
    """

    shared: DataFrame
    overloaded: DataFrame | None


def repair_timetable(
    spark: SparkSession, source: Source, min_gain: int = 10
) -> DataFrame:
    """Return every valid meeting with its old and new slot, move reason and remaining conflicts.

    A meeting moves at most once, keeps its duration, and only moves to a slot where its instructor
    is free. It moves if its instructor is double-booked or if moving resolves at least ``min_gain``
    student conflicts. The search runs until no such move remains. The slot with the fewest student
    conflicts is chosen, with ties broken by distance from the original slot. New slots are a last
    resort for instructor conflicts, which remain only if the instructor has no free slot.
    """
    if min_gain < 1:
        raise ValueError("A move must end at least one clash")
    tables = open_tables(spark, source)
    owner_expr = (
        "IF(instructor_id IS NULL, concat('course ', course_id), string(instructor_id))"
    )
    original_meetings = materialize_weekly_meetings(tables).selectExpr(
        "*",
        "ends - begins AS length",
        f"xxhash64(semester_id, {owner_expr}) AS diary",
        "schedule_id AS slot_id",
        "CAST(NULL AS STRING) AS reason",
    )
    meetings = original_meetings = materialize(original_meetings)
    co_enrollment = _build_co_enrollment(tables)
    slots = materialize(_candidate_slots_by_duration(tables, meetings))
    affected_calendars = applied_moves = None
    while True:
        candidates, row_count = materialize_counted(
            _find_move_candidates(meetings, co_enrollment, min_gain, affected_calendars)
        )
        if row_count:
            proposals, row_count = materialize_counted(
                _select_best_moves(candidates, meetings, slots, min_gain)
            )
        if not row_count:
            break
        moves = materialize(_drop_conflicting_moves(proposals, co_enrollment))
        applied_moves = (
            moves
            if applied_moves is None
            else materialize(applied_moves.union(moves), replacing=applied_moves)
        )
        meetings = _apply_moves(original_meetings, applied_moves)
        affected_calendars = materialize(
            _find_affected_calendars(meetings, proposals, moves, co_enrollment)
        )
    busy_intervals = _get_student_busy_intervals(meetings, co_enrollment)
    return _format_repair_output(
        _with_student_conflicts(_with_instructor_conflicts(meetings), busy_intervals)
    )


def _build_co_enrollment(tables: Tables) -> _CoEnrollment:
    enrollments = get_semester_enrollments(tables)
    heavy_loads = find_heavy_course_loads(tables)
    overloaded = None
    if heavy_loads is not None:
        enrollments, overloaded = split_hot_groups(
            enrollments, STUDENT_SEMESTER_KEY, heavy_loads
        )
        overloaded = materialize(
            overloaded.select(*STUDENT_SEMESTER_KEY, "course_id").distinct()
        )
    symmetric_pairs_expr = "stack(2, course_id_a, course_id_b, course_id_b, course_id_a) AS (course_id, other_id)"
    shared = materialize(shared_students(enrollments, None)).selectExpr(
        symmetric_pairs_expr, "shared_students"
    )
    return _CoEnrollment(shared, overloaded)


def _candidate_slots_by_duration(tables: Tables, meetings: DataFrame) -> DataFrame:
    """Collect the slots in use per duration, plus the same times on other days as ``is_new``."""
    used_slots = meetings.groupBy("length", "begins").agg(
        F.min("schedule_id").alias("slot_id")
    )
    daily_starts_expr = f"sequence(begins % {SECONDS_PER_DAY}, {7 * SECONDS_PER_DAY - 1}, {SECONDS_PER_DAY})"
    daily_slots = used_slots.selectExpr(
        "length", f"explode({daily_starts_expr}) AS begins"
    )
    all_slots = tables["schedule" if "schedule" in tables else "course_schedule"]
    first_id = next_id(all_slots, "schedule_id")
    new_slots = assign_ids(
        daily_slots.subtract(used_slots.drop("slot_id")),
        "slot_id",
        daily_slots.columns,
        first_id,
    )
    slot_expr = f"struct(slot_id, begins, begins + length AS ends, slot_id >= {first_id} AS is_new)"
    return (
        used_slots.unionByName(new_slots)
        .groupBy("length")
        .agg(F.expr(f"collect_list({slot_expr}) AS slots"))
    )


def _get_booked_intervals(meetings: DataFrame) -> DataFrame:
    """Collect each calendar's ``booked`` intervals. ``course`` is null if several share one."""
    return (
        meetings.groupBy("diary", *_INTERVAL_COLUMNS)
        .agg(
            F.expr(
                "IF(min(course_id) = max(course_id), min(course_id), NULL) AS course"
            )
        )
        .groupBy("diary")
        .agg(F.collect_list(F.struct(*_INTERVAL_COLUMNS, "course")).alias("booked"))
    )


def _with_instructor_conflicts(meetings: DataFrame) -> DataFrame:
    has_conflict = f"exists(booked, b -> {_overlap_condition('a.', 'b.')} AND (a.course = b.course) IS NOT TRUE)"
    conflicts = _get_booked_intervals(meetings).selectExpr(
        "diary", f"inline(filter(booked, a -> {has_conflict}))"
    )
    return flag_matches(
        meetings, conflicts, ["diary", *_INTERVAL_COLUMNS], "instructor_clash"
    )


def _get_student_busy_intervals(
    meetings: DataFrame, co_enrollment: _CoEnrollment, courses: DataFrame | None = None
) -> DataFrame:
    """Return the intervals when a course's students attend other courses, with student counts.

    For an overloaded account, this is its full weekly schedule minus the course's own meetings.
    """

    def filter_to_courses(df: DataFrame) -> DataFrame:
        return (
            df if courses is None else skew_safe_join(df, courses, "course_id", "semi")
        )

    intervals, (shared, overloaded) = (
        meetings.select("course_id", *_INTERVAL_COLUMNS),
        co_enrollment,
    )
    other_meetings = skew_safe_join(
        filter_to_courses(shared),
        intervals.withColumnRenamed("course_id", "other_id"),
        "other_id",
    )
    busy_intervals = other_meetings.selectExpr(
        "course_id", *_INTERVAL_COLUMNS, "shared_students AS students"
    )
    if overloaded is None:
        return busy_intervals
    overloaded_meetings = skew_safe_join(overloaded, intervals, "course_id")
    weekly_schedules = overloaded_meetings.groupBy(
        *STUDENT_SEMESTER_KEY, *_INTERVAL_COLUMNS
    ).agg(F.count("*").alias("students"))
    own_course_offsets = filter_to_courses(overloaded_meetings).withColumn(
        "students", F.lit(-1)
    )
    schedules_by_course = skew_safe_join(
        filter_to_courses(overloaded), weekly_schedules, STUDENT_SEMESTER_KEY
    )
    return busy_intervals.unionByName(
        schedules_by_course.unionByName(own_course_offsets).drop(*STUDENT_SEMESTER_KEY)
    )


def _with_student_conflicts(
    meetings: DataFrame, busy_intervals: DataFrame
) -> DataFrame:
    """Add the ``busy`` intervals of each meeting's students and its student conflict count."""
    busy_by_course = (
        busy_intervals.groupBy("course_id", *_INTERVAL_COLUMNS)
        .agg(F.sum("students").alias("students"))
        .groupBy("course_id")
        .agg(F.collect_list(F.struct(*_INTERVAL_COLUMNS, "students")).alias("busy"))
    )
    conflict_count_expr = f"aggregate(busy, 0L, (sum, b) -> IF({_overlap_condition('b.', '')}, sum + b.students, sum))"
    joined = skew_safe_join(meetings, busy_by_course, "course_id", "left")
    return joined.withColumn(
        "student_clashes", F.expr(f"coalesce({conflict_count_expr}, 0)")
    )


def _find_move_candidates(
    meetings: DataFrame,
    co_enrollment: _CoEnrollment,
    min_gain: int,
    calendars: DataFrame | None,
) -> DataFrame:
    """Return unmoved meetings with enough conflicts to move, limited to ``calendars`` if given."""
    scoped_meetings, courses = meetings, None
    if calendars is not None:
        scoped_meetings = skew_safe_join(meetings, calendars, "diary", "semi")
        courses = scoped_meetings.select("course_id")
    unmoved = _with_instructor_conflicts(scoped_meetings).where("reason IS NULL")
    with_conflicts = _with_student_conflicts(
        unmoved, _get_student_busy_intervals(meetings, co_enrollment, courses)
    )
    return with_conflicts.where(f"instructor_clash OR student_clashes >= {min_gain}")


def _select_best_moves(
    candidates: DataFrame, meetings: DataFrame, slots: DataFrame, min_gain: int
) -> DataFrame:
    """Score every free slot for each candidate meeting and keep the best as ``target``."""
    calendars = _get_booked_intervals(
        skew_safe_join(meetings, candidates.select("diary").distinct(), "diary", "semi")
    )
    free_slots_expr = (
        f"filter(slots, s -> NOT exists(booked, b -> {_overlap_condition('b.', 's.')}))"
    )
    meeting_columns = [
        *_MEETING_KEY,
        *_INTERVAL_COLUMNS,
        "diary",
        "instructor_clash",
        "student_clashes",
    ]
    scored_moves = (
        skew_safe_join(
            repartition_across_tasks(
                skew_safe_join(candidates, calendars, "diary"), *_MEETING_KEY
            ),
            slots,
            "length",
        )
        .selectExpr(*meeting_columns, "busy", f"explode({free_slots_expr}) AS target")
        .selectExpr(*meeting_columns, "target", "explode_outer(busy) AS b")
        .groupBy(*meeting_columns, "target")
        .agg(
            F.expr(
                f"sum(IF({_overlap_condition('b.', 'target.')}, b.students, 0)) AS clashes_there"
            )
        )
        .withColumn("gain", F.expr("student_clashes - clashes_there"))
        .where(f"instructor_clash OR gain >= {min_gain} AND NOT target.is_new")
    )
    distance = F.expr("abs(target.begins - begins)")
    return first_row_per_group(
        scored_moves,
        _MEETING_KEY,
        ["target.is_new", F.desc("gain"), distance, "target.begins"],
    )


def _drop_conflicting_moves(
    proposals: DataFrame, co_enrollment: _CoEnrollment
) -> DataFrame:
    """Drop moves that conflict with a higher-priority move.

    Two moves conflict if they share an instructor or student and either their targets overlap or
    they resolve the same conflict.
    """
    priority = F.struct(
        "instructor_clash", ~F.col("target.is_new"), "gain", *_MEETING_KEY
    )
    ranked = proposals.withColumn("merit", priority)
    other_moves = ranked.selectExpr("course_id AS other_id", "struct(*) AS rival")
    move_pairs = skew_safe_join(
        skew_safe_join(co_enrollment.shared, ranked, "course_id"),
        other_moves,
        "other_id",
    )
    has_conflict = f"{_overlap_condition('rival.', '')} OR {_overlap_condition('rival.target.', 'target.')}"
    outranked = move_pairs.where(f"rival.merit > merit AND ({has_conflict})").select(
        *_MEETING_KEY
    )
    outranked = outranked.unionByName(_find_outranked_moves(ranked, ["diary"]))
    if co_enrollment.overloaded is not None:
        overloaded_moves = skew_safe_join(co_enrollment.overloaded, ranked, "course_id")
        outranked = outranked.unionByName(
            _find_outranked_moves(overloaded_moves, STUDENT_SEMESTER_KEY)
        )
    return proposals.join(outranked.distinct(), _MEETING_KEY, "anti")


def _find_outranked_moves(ranked: DataFrame, calendar_key: list[str]) -> DataFrame:
    """Find moves that overlap a higher-priority move in the same person's calendar.

    Source intervals are compared with source intervals, and targets with targets.
    """
    source_and_target_expr = """stack(2, true, begins, ends, false, target.begins, target.ends)
              AS (leaves, begins, ends)"""
    intervals = ranked.selectExpr(
        *calendar_key, *_MEETING_KEY, "merit", source_and_target_expr
    )
    max_priorities = (
        intervals.groupBy(*calendar_key, "leaves", *_INTERVAL_COLUMNS)
        .agg(F.max("merit").alias("merit"))
        .groupBy(*calendar_key, "leaves")
        .agg(F.collect_list(F.struct(*_INTERVAL_COLUMNS, "merit")).alias("best"))
    )
    is_outranked = (
        f"exists(best, b -> b.merit > merit AND {_overlap_condition('b.', '')})"
    )
    return (
        skew_safe_join(intervals, max_priorities, [*calendar_key, "leaves"])
        .where(is_outranked)
        .select(*_MEETING_KEY)
    )


def _find_affected_calendars(
    meetings: DataFrame,
    proposals: DataFrame,
    moves: DataFrame,
    co_enrollment: _CoEnrollment,
) -> DataFrame:
    """Return calendars to recheck: those with a proposal or with students in a moved course."""
    moved_courses, (shared, overloaded) = moves.select("course_id"), co_enrollment
    courses = skew_safe_join(shared, moved_courses, "course_id").selectExpr(
        "other_id AS course_id"
    )
    if overloaded is not None:
        student_semesters = (
            skew_safe_join(overloaded, moved_courses, "course_id")
            .select(*STUDENT_SEMESTER_KEY)
            .distinct()
        )
        courses = courses.unionByName(
            skew_safe_join(overloaded, student_semesters, STUDENT_SEMESTER_KEY).select(
                "course_id"
            )
        )
    affected_meetings = skew_safe_join(
        meetings, courses.distinct(), "course_id", "semi"
    )
    return (
        affected_meetings.select("diary")
        .unionByName(proposals.select("diary"))
        .distinct()
    )


def _apply_moves(meetings: DataFrame, moves: DataFrame) -> DataFrame:
    reason_expr = "IF(instructor_clash, 'INSTRUCTOR_CLASH', 'STUDENT_CLASH') AS why"
    joined = meetings.join(
        moves.selectExpr(*_MEETING_KEY, "target", reason_expr), _MEETING_KEY, "left"
    )
    updates = {
        name: F.coalesce(f"target.{name}", name)
        for name in ("slot_id", *_INTERVAL_COLUMNS)
    }
    updates["reason"] = F.coalesce("why", "reason")
    return joined.withColumns(updates).drop("target", "why")


def _format_repair_output(meetings: DataFrame) -> DataFrame:
    return meetings.withColumn("new_day_of_week", weekday_name("begins")).selectExpr(
        *_MEETING_KEY,
        "semester_id",
        "instructor_id",
        "day_of_week",
        "start_time AS start_seconds",
        "end_time AS end_seconds",
        "reason IS NOT NULL AS moved",
        "reason",
        "slot_id AS new_schedule_id",
        "new_day_of_week",
        f"begins % {SECONDS_PER_DAY} AS new_start_seconds",
        f"ends % {SECONDS_PER_DAY} AS new_end_seconds",
        "instructor_clash",
        "student_clashes",
    )


def _overlap_condition(left_prefix: str, right_prefix: str) -> str:
    """Build a SQL overlap predicate from two intervals' ``begins``/``ends`` column prefixes."""
    return f"({left_prefix}begins < {right_prefix}ends AND {right_prefix}begins < {left_prefix}ends)"
