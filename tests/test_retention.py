"""Tests for archiving departed students and exporting grades for research. All keys are fake."""

import hmac
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.functions.crypto import hmac_sha256
from rollbook.plans.academics.research import export_research_grades
from rollbook.plans.maintenance.archive import (
    ARCHIVE_TABLES,
    archive_departed_students,
    archive_inactive_students,
)
from rollbook.sources.store import Store
from tests.comparison import get_physical_plan
from tests.datasets import (
    course,
    make_dataset,
    request,
    collect_sorted,
    student,
    make_valid_dataset,
)

KEY = b"made-up-key-0123"
LONG_AGO = date(2024, 1, 10)
CUTOFF = date(2025, 6, 26)


@pytest.fixture
def campus(spark):
    """Return a dataset in which only student 1 is eligible for archiving.

    Students 2 to 5 are each retained by a different kind of activity date; student 6 has no dates.
    """
    return make_dataset(
        spark,
        student=[student(student_id) for student_id in (1, 1, 2, 3, 4, 5, 6)],
        semester=[(1, "Old", LONG_AGO, date(2024, 5, 1)), (2, "New", LONG_AGO, CUTOFF)],
        course=[course(1), course(2, semester_id=2)],
        enrollment=[
            *[
                (n, student_id, 1, None, LONG_AGO)
                for n, student_id in enumerate([1, 1, 3, 4, 99, None])
            ],
            (6, 2, 2, None, None),
            (7, 5, 77, None, CUTOFF),
            (8, 6, None, None, None),
        ],
        waitlist=[(1, 1, 2, LONG_AGO, 1), (2, 3, 1, CUTOFF, 1)],
        registration_request=[request(1, 4, None)],
    )


def test_archive_moves_all_rows_of_departed_student_and_is_idempotent(
    spark, campus, tmp_path
):
    report = collect_sorted(
        archive_departed_students(spark, campus, tmp_path, CUTOFF, KEY)
    )
    assert report == [
        (1, date(2024, 5, 1), True, 0, 3),
        (2, CUTOFF, False, 1, 0),
        (3, CUTOFF, False, 2, 0),
        (4, date(2026, 6, 12), False, 1, 0),
        (5, CUTOFF, False, 1, 0),
        (6, None, False, 1, 0),
    ]
    store = Store(spark, tmp_path)
    for name in ("enrollment", "waitlist"):
        assert collect_sorted(
            store[name].union(store[ARCHIVE_TABLES[name]])
        ) == collect_sorted(campus[name])
    assert (
        collect_sorted(archive_departed_students(spark, campus, tmp_path, CUTOFF))
        == report
    )
    assert Store(spark, tmp_path).version == store.version == 2
    contents = (pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet"))
    assert not any("made-up-1" in str(rows) for rows in contents)


def test_failed_archive_commits_nothing_and_later_cutoff_appends_to_archive(
    spark, campus, tmp_path, monkeypatch
):
    def get_row_counts():
        return {name: df.count() for name, df in Store(spark, tmp_path).items()}

    def fail_on_waitlist(name, *args):
        if name == "waitlist":
            raise OSError("disk full")
        Store.replace(store, name, *args)

    archive_departed_students(spark, campus, tmp_path, CUTOFF, KEY)
    store = Store(spark, tmp_path)
    counts_before = get_row_counts()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "replace", fail_on_waitlist)
        archive_inactive_students(store, campus, date(2026, 1, 1))
    assert get_row_counts() == counts_before
    assert archive_inactive_students(store, campus, date(2026, 1, 1)) == 3
    assert collect_sorted(store["student_archive"], "student_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


@pytest.mark.parametrize("key", [KEY, b"k" * 64, b"k" * 65])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, key):
    hashed_df = spark.range(3).select(
        hmac_sha256(spark, key, F.col("id").cast("string"))
    )
    expected = [(hmac.new(key, b"%d" % n, "sha256").hexdigest(),) for n in range(3)]
    assert hashed_df.collect() == expected
    assert bytes(
        byte ^ 0x36 for byte in key[:8]
    ).hex().upper() not in get_physical_plan(hashed_df)


def test_export_generalises_quasi_identifiers_and_suppresses_small_groups(
    spark, tmp_path
):
    major_by_student = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 99, 7: 1}
    data = make_valid_dataset(
        major=[(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 2, "d")],
        student=[
            student(student_id, major_id=major_id)
            for student_id, major_id in major_by_student.items()
        ],
        grade=[(1, "A", Decimal("3.675"))],
        enrollment=[
            (n, n, 1, 1, LONG_AGO if n < 7 else CUTOFF) for n in (*major_by_student, 8)
        ]
        + [(20, 2, 1, None, CUTOFF), (21, 7, 404, 1, LONG_AGO)],
    )
    exported_df = export_research_grades(
        spark, make_dataset(spark, **data), tmp_path, KEY, least_group=2
    )
    student_by_pseudonym = {
        hmac.new(KEY, b"%d" % student_id, "sha256").hexdigest(): student_id
        for student_id in major_by_student
    }
    row_by_student = {
        student_by_pseudonym[row.pseudonym]: row for row in exported_df.collect()
    }
    expected_quasi_identifiers = (
        [(1, 1, 2024)] * 2 + [(None, 1, 2024)] * 2 + [(None, None, 2024)] * 2
    )
    assert {student_id: row[2:5] for student_id, row in row_by_student.items()} == dict(
        enumerate(expected_quasi_identifiers, 1)
    )
    assert (row_by_student[1].grade_point, row_by_student[2].grade_point) == (
        Decimal("3.675"),
        None,
    )
    for file in tmp_path.rglob("*.parquet"):
        stored_table = pq.read_table(file)
        assert (
            stored_table.column_names == exported_df.columns
            and stored_table == stored_table.sort_by("pseudonym")
        )


@pytest.mark.parametrize("job", [archive_departed_students, export_research_grades])
def test_persistent_output_requires_key(spark, campus, tmp_path, job):
    with pytest.raises(ValueError, match="needs a key"):
        job(spark, campus, tmp_path)
