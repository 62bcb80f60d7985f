"""Small test datasets. All people, passwords and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import EXTRACT_SPECS, REQUEST_SPEC
from rollbook.sources.store import Store

SPECS = {**EXTRACT_SPECS, REQUEST_SPEC.name: REQUEST_SPEC}
REGISTRATION_OPENS_AT = datetime(2026, 6, 12, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(5,3)": pa.decimal128(5, 3),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.table(
        {
            field.name: pa.array([row[index] for row in rows], _ARROW_TYPES[field.type])
            for index, field in enumerate(SPECS[name].fields)
        }
    )


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SPECS[name].ddl)


def make_dataset(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Create an in-memory DataFrame for every table. Omitted tables are empty."""
    return {name: make_df(spark, name, rows.get(name, [])) for name in SPECS}


def write_dataset(output_dir: Path, **rows: list[tuple]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_latest_version_rows(store: Store) -> dict[str, int]:
    """Return per-table row counts for the files written by the store's latest version."""
    version_prefix = f"/v{store.version:08d}-"
    return {
        name: store.read_folders(
            name, [path for path in store.paths(name) if version_prefix in path]
        ).count()
        for name in store
    }


def student(student_id: int, **overrides: object) -> tuple:
    defaults = {
        "major_id": 1,
        "first_name": "Ro",
        "last_name": f"Vale{student_id}",
        "email": f"s{student_id}@example.org",
        "password_text": "made-up-1",
    }
    return (student_id, *{**defaults, **overrides}.values())


def course(course_id: int, **overrides: object) -> tuple:
    defaults = {
        "semester_id": 1,
        "department_id": 1,
        "instructor_id": 1,
        "course_name": f"Course {course_id}",
        "credits": 3,
        "capacity": 5,
    }
    return (course_id, *{**defaults, **overrides}.values())


def request(
    request_id: int, student_id: object, course_id: object, second=0.0, delay=0.0
) -> tuple:
    requested_at = REGISTRATION_OPENS_AT + timedelta(seconds=second)
    return (
        request_id,
        student_id,
        course_id,
        requested_at,
        requested_at + timedelta(seconds=delay),
    )


def make_valid_dataset(**overrides: list[tuple]) -> dict[str, list[tuple]]:
    """Return a dataset that passes all validation rules, with optional table overrides."""
    return {
        "department": [(1, "Cartography"), (2, "Bell Founding")],
        "major": [(1, 1, "Sea Charts")],
        "semester": [(1, "Autumn", date(2026, 9, 8), date(2026, 12, 12))],
        "grade": [(1, "P", Decimal("3.335")), (2, "N", Decimal("0"))],
        "student": [student(row_id) for row_id in range(1, 31)],
        "instructor": [student(1, last_name="Quill")],
        "course": [course(1), course(2, credits=4)],
        "course_schedule": [
            (1, 1, "Monday", "9:00", "10:30"),
            (2, 1, "Monday", "9:00", "10:30"),
        ],
        **overrides,
    }


def make_large_dataset() -> dict[str, list[tuple]]:
    """Return 24,000 enrollments and 12,000 requests for 3,000 student ids; id 0 is an orphan."""
    randrange = random.Random(1).randrange
    requests = [
        request(n, randrange(3000), randrange(100), randrange(10**9) / 1e6)
        for n in range(12_000)
    ]
    return make_valid_dataset(
        student=[student(row_id) for row_id in range(1, 3000)],
        course=[course(row_id, capacity=30) for row_id in range(1000)],
        enrollment=[
            (n, n // 8, randrange(1000), 1 + n % 2, date(2026, 5, 1))
            for n in range(24_000)
        ],
        registration_request=[*requests, *requests[::100]],
    )


def make_dirty_dataset(seed: int) -> dict[str, list[tuple]]:
    """Return a skewed dataset with nulls, duplicates, ties, orphaned keys and extreme values."""
    rng = random.Random(seed)
    student_ids = range(-2, 40)
    course_ids = range(-1, 24)
    cohort_course_ids = range(30, 35)

    def pick_value(values, *edge_cases):
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < 0.08
            else rng.choice(values)
        )

    def pick_id(ids, hot_key=None):
        return (
            hot_key
            if hot_key is not None and rng.random() < 0.33
            else pick_value(ids, 999, 2**40)
        )

    def add_duplicates(rows):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * 15]
        return rng.sample(rows, len(rows))

    def make_person(person_id, parent_ids):
        return (
            person_id,
            pick_id(parent_ids),
            pick_value(
                ["Ann", "ann ", "Anne", "Änn", "Bo", "B😀", "Cy"], "", " ", "x" * 51
            ),
            pick_value(
                ["Lee", "LEE", "Le", "Lea", "Ng", "Oyelaran", "Park"],
                "",
                "y" * 50 + "  ",
            ),
            pick_value(
                [f" M{n}@x" for n in range(25)] + ["m1@x"] + ["none@x"] * 6,
                "",
                "e" * 51,
            ),
            pick_value(["made-up", " padded ", ""], "é" * 114, "é" * 115),
        )

    def pick_date():
        start = rng.choice([date(2025, 12, 1), date(2026, 3, 2), date(2026, 5, 2)])
        return pick_value(
            [start + timedelta(days) for days in (0, 1, 11, 12, 30, 31, 40)]
        )

    def make_schedule_row(course_id, slot):
        return (
            course_id,
            slot,
            pick_value(
                ["Monday", "monday  ", "SUNDAY"], "Thu", " Friday", "", "Wednesdayyy"
            ),
            pick_value(
                ["0:00", "9:00", "09:30:59", "10:00", "11:30"],
                "noon",
                "9:00\n",
                "9:5",
                "٩:٠٠",
            ),
            pick_value(
                ["10:00", "10:30", "12:00:01", "23:59:59"], "24:00", " 9:00", "9:60"
            ),
        )

    def make_request(request_id):
        offset_seconds = rng.choice([0, 57_590, 260_990, 606_600]) + rng.choice(
            [0, 0, 1, 10, 30, 59.999999, 60, 1860, 1860.000001, 3600, 5400]
        )
        delay = rng.choice([0, 0, 0.5, -1, 600, 600.000001, 300_000])
        return request(
            request_id,
            pick_id(student_ids, hot_key=3),
            pick_id(course_ids, hot_key=5),
            offset_seconds,
            delay,
        )

    semesters = [
        (4, 2025, 4),
        (2, 2025, 9),
        (1, 2026, 1),
        (5, 2026, 9),
        (3, 2026, 9),
        (6, 2027, 1),
    ]
    grade_points = [
        "0",
        "1.5",
        "2.345",
        "4",
        "3.25",
        None,
        "4.004",
        "4.005",
        "-0.004",
        "-0.005",
        "9.995",
    ]
    grade_letters = ["N", "", "t  ", "H2", "\\N", "INC", '",', " a", "%\n", "😀", "Z"]
    schedule_keys = {(pick_id(course_ids) or 0, rng.randrange(8)) for _ in range(60)}
    return {
        "department": [(1, "R&D <1>"), (2, "R&D <1>"), (3, "é" * 101), (4, "Idle")],
        "major": [
            (1, 1, "A"),
            (2, 2, "A"),
            (3, None, "B"),
            (4, 9, "C"),
            (5, 3, "m" * 101),
        ],
        "semester": [
            (row_id, f"Term {row_id}", date(year, month, 8), date(year, month + 3, 12))
            for row_id, year, month in semesters
        ]
        + [(7, "Ends today", date(2026, 3, 1), date(2026, 6, 26))],
        "grade": [
            (row_id, letter, points and Decimal(points))
            for row_id, (letter, points) in enumerate(zip(grade_letters, grade_points))
        ],
        "student": add_duplicates(
            [make_person(row_id, [1, 1, 1, 2, 2, 3, 4, 5]) for row_id in student_ids]
        ),
        "instructor": add_duplicates(
            [make_person(row_id, [1, 2]) for row_id in range(4)]
        ),
        "course": [
            (
                row_id,
                pick_id([4, 2, 1, 7, 5, 3, 3, 3, 3]),
                pick_id([1, 1, 2, 3]),
                pick_id(range(4)),
                pick_value(["Maps", " maps ", 'Knots, "advanced"\n'], "", "n" * 101),
                pick_value([1, 3, 4, 6], 0, -1, 2**31 - 1),
                pick_value([5, 18, 22, 26, 30, 100], 0, -(2**31), 101, 2**31 - 1),
            )
            for row_id in course_ids
        ]
        + [course(row_id, semester_id=3) for row_id in cohort_course_ids],
        "course_schedule": add_duplicates(
            [make_schedule_row(*key) for key in sorted(schedule_keys)]
        ),
        "course_prerequisite": add_duplicates(
            [
                (pick_id(course_ids) or 0, pick_id(course_ids, hot_key=2) or 0)
                for _ in range(22)
            ]
            + [(7, 7), (8, 9), (9, 999), (999, 8)]
        ),
        "enrollment": [
            (
                row_id,
                pick_id(student_ids, 3),
                pick_id(course_ids, 2),
                pick_id([*range(11), *range(5)]),
                pick_date(),
            )
            for row_id in rng.sample(range(-5, 50_000), 800)
        ]
        + [
            (
                50_000 + n,
                rng.randrange(16),
                rng.choice(cohort_course_ids),
                None,
                pick_date(),
            )
            for n in range(190)
        ],
        "waitlist": [
            (
                row_id,
                pick_id(student_ids, 3),
                pick_id(course_ids, 6),
                pick_date(),
                pick_value(range(5)),
            )
            for row_id in rng.sample(range(5_000), 240)
        ],
        "registration_request": add_duplicates(
            [make_request(n) for n in rng.sample(range(5_000), 700)]
        ),
    }
