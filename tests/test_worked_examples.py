"""Small test cases with expected results calculated by hand from each job's rules."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rollbook import catalog
from tests.datasets import (
    REGISTRATION_OPENS_AT,
    course,
    make_dataset,
    request,
    collect_sorted,
    student,
    make_valid_dataset,
)

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
GRADES = [
    (1, "A", Decimal(4)),
    (2, "F ", Decimal(0)),
    (3, "B", Decimal(3)),
    (4, "INC", None),
]

# Three semesters with IDs in reverse chronological order. Each has one course with the same ID.
THREE_SEMESTER_TABLES = {
    "semester": [
        (3 - n, "Term", date(2024 + n, 1, 1), date(2024 + n, 6, 30)) for n in range(3)
    ],
    "course": [course(n, semester_id=n) for n in (1, 2, 3)],
}


@pytest.fixture
def run(spark):
    """Return a function that runs a job on the valid dataset with the given table overrides."""
    jobs = catalog.jobs()
    return lambda job_name, **overrides: collect_sorted(
        jobs[job_name](spark, make_dataset(spark, **make_valid_dataset(**overrides)))
    )


def seats(*rows):
    """Build enrollment rows with sequential IDs from (student, course[, grade[, date]]) tuples."""
    return [
        (row_id, *row, *(None, MAY)[len(row) - 2 :])
        for row_id, row in enumerate(rows, 1)
    ]


def make_waitlist_rows(*pairs):
    return [(row_id, *pair, JUNE, row_id) for row_id, pair in enumerate(pairs, 1)]


def test_reports_not_null_violations(run):
    incomplete_student = student(1, first_name=None, last_name="", email=None)
    tables = {
        "student": [incomplete_student] * 2,
        "course_schedule": [(1, 7, None, "9:00", "10:00")],
    }
    assert run("check_not_null", **tables, enrollment=seats((None, 1))) == [
        ("course_schedule", 1, 7, "day_of_week"),
        ("enrollment", 1, None, "student_id"),
        ("student", 1, None, "email"),
        ("student", 1, None, "first_name"),
    ]


def test_reports_duplicate_primary_keys(run):
    tables = {
        "student": [student(4)] * 3,
        "course_prerequisite": [(1, 2), (2, 1), (2, 1)],
    }
    expected = [("course_prerequisite", 2, 1, 2), ("student", 4, None, 3)]
    assert run("check_primary_keys", **tables) == expected
    assert run("check_single_keys", **tables) == [("student", 4, 3)]
    assert run("check_composite_keys", **tables) == expected[:1]


def test_reports_foreign_key_violations(run):
    tables = {
        "enrollment": seats((99, 1), (99, None, 7)),
        "course_prerequisite": [(1, 8)],
    }
    assert run("check_foreign_keys", **tables) == [
        ("course_prerequisite", "prerequisite_course_id", 8, 1),
        ("enrollment", "grade_id", 7, 1),
        ("enrollment", "student_id", 99, 2),
    ]


def test_reports_check_constraint_violations(run):
    days = ["monday ", " Friday", None]
    points = ["4.004", "4.005", "-0.004", "-0.005"]
    tables = {
        "course": [
            course(n, capacity=capacity)
            for n, capacity in enumerate([None, 4, 5, 100, 101])
        ],
        "course_schedule": [(1, n, day, "9:00", "10:00") for n, day in enumerate(days)],
        "grade": [(n, "X", Decimal(point)) for n, point in enumerate(points)],
        "enrollment": seats((1, 1, 1), (2, 1, 1)),
    }
    capacity_violations = [
        ("capacity", n, None, value) for n, value in [(0, None), (1, "4"), (4, "101")]
    ]
    grade_violations = [
        ("grade_point", 1, None, "4.005"),
        ("grade_point", 3, None, "-0.005"),
    ]
    weekday_violations = [("weekday", 1, 1, " Friday")]
    assert (
        run("check_value_rules", **tables)
        == capacity_violations + grade_violations + weekday_violations
    )
    assert run("check_capacity", **tables) == capacity_violations
    assert run("check_weekday", **tables) == weekday_violations
    assert run("check_grade_point", **tables) == [(1, "4.005", 2), (3, "-0.005", 0)]


def test_reports_max_length_violations(run):
    at_limit = student(1, first_name="😀" * 50 + "  ", password_text="é" * 114)
    over_limit = student(2, email="e" * 51, password_text="é" * 114 + " ")
    instructors = [student(1, email="e" * 51)]
    assert run(
        "check_length", student=[at_limit, over_limit], instructor=instructors
    ) == [
        ("student", 2, None, "email", 51, 50),
        ("student", 2, None, "password_text", 229, 228),
    ]


def test_course_listings(run):
    tables = {
        "course": [course(1), course(3, instructor_id=9)],
        "enrollment": seats(*[(1, 1)] * 6),
    }
    assert run("course_offerings", **tables) == [(1, "Course 1", "Autumn", "Ro Quill")]
    assert run("course_meetings", **tables) == [(1, 1, "Monday", 32_400, 37_800, 1, 1)]
    assert [row[-2:] for row in run("course_seats", **tables)] == [(6, -1), (0, 5)]
    assert run("department_courses", **tables) == [
        (1, "Cartography", 1, "Course 1"),
        (1, "Cartography", 3, "Course 3"),
        (2, "Bell Founding", None, None),
    ]


def test_enrollment_listings(run):
    tables = {
        "grade": GRADES,
        "student": [student(1), student(1), student(2, last_name=None)],
        "enrollment": seats((1, 1, 1), (1, 1, 9), (2, 2, 4, None), (3, 1)),
    }
    grades = [row[-2:] for row in run("enrollment_grades", **tables)]
    assert grades == [("A ", 4), (None, None), ("INC", None), (None, None)]
    assert run("enrollment_details", **tables) == [
        (1, 1, "Ro Vale1", "Course 1", "Autumn", "Ro Quill", MAY, "A "),
        (2, 1, "Ro Vale1", "Course 1", "Autumn", "Ro Quill", MAY, None),
        (3, 2, None, "Course 2", "Autumn", "Ro Quill", None, "INC"),
    ]


def test_request_precheck_returns_flags_and_capacities(run):
    tables = {
        "enrollment": seats((1, 1), (1, 1), (None, 1), (1, 9)),
        "waitlist": make_waitlist_rows((1, 1)),
        "registration_request": [
            *[request(1, 1, 1)] * 2,
            request(2, None, 1),
            request(3, 2, 9),
        ],
    }
    expected = [
        (1, True, True, True, 5, 3, 1),
        (2, False, False, False, 5, 3, 1),
        (3, False, False, True, None, 1, 0),
    ]
    assert run("request_precheck", **tables) == expected
    assert [row[3:] for row in run("request_pair_flags", **tables)] == [
        r[1:3] for r in expected
    ]
    assert [row[3:] for row in run("request_capacities", **tables)] == [
        r[4:] for r in expected
    ]


def test_demand_counts_a_retrying_student_once(run):
    requests = [request(n, min(n, 22), 1, second=n) for n in range(1, 26)]
    assert run(
        "registration_demand_report", registration_request=requests + requests[:1]
    ) == [
        (1, 25, 5, 15, 2, REGISTRATION_OPENS_AT + timedelta(seconds=5)),
        (2, 0, 0, 0, 0, None),
    ]


def test_late_request_loses_last_seat(run):
    requests = [
        request(1, 1, 1, second=0, delay=9),
        request(2, 2, 1, second=1),
        request(3, 3, 1, 20),
    ]
    tables = {"registration_request": requests, "enrollment": seats(*[(None, 1)] * 4)}
    assert run("late_request_impact", **tables) == [
        (1, 1, "ENROLLED", "WAITLISTED"),
        (1, 2, "WAITLISTED", "ENROLLED"),
    ]


def test_reports_schedule_conflict_for_new_enrollment(run):
    tables = {
        "enrollment": seats((1, 1)),
        "registration_request": [request(n, n, 2) for n in (1, 2)],
    }
    assert run("registration_clashes", **tables) == [(1, 1, 2, 1, 5400)]


def test_rejected_rows_are_traced_to_root_cause(run):
    tables = {"major": [(1, 1, "m" * 101)], "enrollment": seats((1, 1), (2, 1))}
    assert run("refusal_root_causes", **tables) == [
        ("major", 1, "TOO_LONG", "enrollment", 2),
        ("major", 1, "TOO_LONG", "student", 30),
    ]


def test_reports_duplicate_student_course_pairs(run):
    rows = seats(
        (1, 1, 1), (1, 1, 1, None), (1, 1, 2), (2, 1), (3, 1), (None, 1), (None, 1)
    )
    assert run(
        "repeated_pairs_audit", enrollment=rows, waitlist=make_waitlist_rows((2, 1))
    ) == [
        (1, 1, 3, 0, 2, MAY, MAY),
        (2, 1, 1, 1, 0, MAY, JUNE),
    ]


def test_overbooked_enrollments_rank_null_dates_last(run):
    rows = seats((1, 1, None, None), (2, 1, None, JUNE), (None, 1), (4, 2))
    courses = [course(1, capacity=1), course(2, capacity=0)]
    result = run("overbooked_enrollments", enrollment=rows, course=courses)
    assert result == [(1, 1, 1, 1, 3), (2, 1, 2, 1, 2), (4, 2, 4, 0, 1)]


def test_reports_late_enrollments(run):
    dates = [date(2024, 6, 30), date(2024, 7, 1), date(2025, 1, 1), None]
    result = run(
        "late_enrollments",
        **THREE_SEMESTER_TABLES,
        enrollment=seats(*((1, 3, 1, d) for d in dates)),
    )
    assert result == [(2, 1, 3, 1, None), (3, 1, 3, 185, 2)]


def test_reports_missing_prerequisite_reasons(run):
    attempts = [(1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 1), (3, 1, 4)]
    rows = seats(*attempts, *((student_id, 2) for student_id in range(1, 5)))
    tables = {
        "grade": GRADES,
        "enrollment": rows,
        "course_prerequisite": [(2, 1), (2, 1), (2, 2)],
    }
    expected = [(2, 2, 1, "FAILED"), (3, 2, 1, "UNGRADED"), (4, 2, 1, "NEVER_TAKEN")]
    assert run("missing_prerequisites", **tables) == expected


def test_accounts_merge_transitively_but_not_on_placeholder_email(run):
    linked_accounts = [
        student(1),
        student(2, email=" S1@example.org"),
        student(3, last_name="VALE2 "),
    ]
    unrelated_accounts = [
        student(student_id, email="none@example.org") for student_id in range(4, 10)
    ]
    merged = run(
        "merge_student_accounts",
        student=linked_accounts + unrelated_accounts,
        enrollment=seats((1, 1), (3, 1)),
    )
    assert merged == [(n, 1, 3, 2) for n in (1, 2, 3)] + [
        (n, n, 1, 0) for n in range(4, 10)
    ]


def test_workload_and_occupancy_exclude_invalid_meetings(run):
    meetings = [(1, 1, "monday ", "9:00", "9:30:01")] * 2 + [
        (2, 2, "Monday", "9:30", "10:00")
    ]
    tables = {
        "course_schedule": [*meetings, (2, 3, "Thu", "9:00", "10:00")],
        "enrollment": seats((1, 1), (1, 2), (2, 2), (None, 2)),
    }
    assert run("instructor_workload", **tables) == [(1, 1, 2, 7, 4, 2, 3601)]
    expected_occupancy = [(1, "Monday", "09:00", 1, 1), (1, "Monday", "09:30", 2, 2)]
    assert run("timetable_occupancy", **tables) == expected_occupancy
