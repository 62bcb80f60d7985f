"""Tests that incrementally maintained tables match a full rebuild."""

from datetime import date, datetime

from rollbook.plans.maintenance import grade_postings, seat_status, semester_folders
from rollbook.plans.reports.standard import course_registration_status
from rollbook.policy import REPORT_TIME
from rollbook.sources.store import Store
from rollbook.sources.tables import open_tables
from tests.datasets import course, make_df, collect_sorted, count_latest_version_rows

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


def test_merge_postings_handles_overlapping_duplicate_and_out_of_order_batches(
    spark, tmp_path
):
    first_batch = [(5, 1, 1, None, JUNE), (6, None, 1, 1, MAY), (7, 2, 1, 1, None)]
    second_batch = [
        (4, 1, 1, 2, MAY),
        (8, 2, 1, 2, None),
        (9, 2**40, 1, 1, MAY),
        *first_batch[:2],
    ]
    merged = [
        grade_postings.merge_postings(
            Store(spark, tmp_path), make_df(spark, "enrollment", rows)
        )
        for rows in (first_batch, second_batch, second_batch)
    ]
    store = Store(spark, tmp_path)
    assert merged == [True, True, False] and store.version == 2
    assert collect_sorted(store[grade_postings.CURRENT_GRADE_TABLE]) == [
        (1, 1, 5, None, MAY, 2),
        (2, 1, 8, 2, None, 2),
        (2**40, 1, 9, 1, MAY, 1),
    ]
    assert collect_sorted(store[grade_postings.QUARANTINE_TABLE]) == [first_batch[1]]


def test_single_posting_writes_one_row_regardless_of_table_size(spark, tmp_path):
    store = Store(spark, tmp_path)
    for rows in ([(n, n % 7, n, 1, MAY) for n in range(500)], [(500, 3, 3, 2, JUNE)]):
        grade_postings.merge_postings(store, make_df(spark, "enrollment", rows))
    assert count_latest_version_rows(store)[grade_postings.CURRENT_GRADE_TABLE] == 1


def test_incremental_seat_refresh_matches_full_rebuild(spark, messy, tmp_path):
    tables = open_tables(spark, messy)
    store = Store(spark, tmp_path)
    initial_time = datetime(2026, 6, 1)
    initial_df, batch_df = (
        tables["enrollment"].where(f"enrollment_id {condition}")
        for condition in ("> 900", "<= 900")
    )
    seat_status.build_seat_status(store, tables, initial_df, initial_time)
    for _ in range(2):
        changes_df = seat_status.refresh_seats(store, batch_df, REPORT_TIME, "june")

    columns = ("course_id", "enrolled_count", "registration_status")
    before = collect_sorted(
        course_registration_status(
            spark, {**tables, "enrollment": initial_df}, initial_time
        ),
        *columns,
    )
    after = collect_sorted(course_registration_status(spark, tables), *columns)
    assert (
        collect_sorted(Store(spark, tmp_path)[seat_status.SEAT_STATUS_TABLE], *columns)
        == after
    )
    assert collect_sorted(changes_df) == [
        (old[0], old[1], new[1], old[2], new[2])
        for old, new in zip(before, after)
        if old != new
    ]


def test_upsert_rewrites_only_changed_semester_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    courses_df = make_df(spark, "course", [course(n, semester_id=n) for n in (1, 2, 3)])

    def upsert(*rows):
        batch_df = make_df(spark, "enrollment", rows)
        return semester_folders.upsert_semester_partitions(store, batch_df, courses_df)

    assert upsert(*[(n, 1, n, None, MAY) for n in (1, 2, 3, 99)]) == [
        "1",
        "2",
        "3",
        "null",
    ]
    unchanged_paths = store.paths(semester_folders.ENROLLMENT_BY_SEMESTER_TABLE, ["3"])
    unchanged = (3, 1, 3, None, MAY)
    regraded = (99, 1, 99, 1, MAY)
    moved = (1, 1, 2, None, MAY)
    assert upsert(unchanged, regraded, moved) == ["1", "2", "null"]
    assert upsert(unchanged, regraded, moved) == []
    assert (
        store.paths(semester_folders.ENROLLMENT_BY_SEMESTER_TABLE, ["3"])
        == unchanged_paths
    )
    summary_df = semester_folders.summarise_partitions(Store(spark, tmp_path))
    assert collect_sorted(summary_df) == [(None, 1, 1), (2, 2, 0), (3, 1, 0)]
    parquet_df = spark.read.parquet(
        *store.paths(semester_folders.ENROLLMENT_BY_SEMESTER_TABLE)
    )
    assert collect_sorted(parquet_df, "enrollment_id") == [(1,), (2,), (3,), (99,)]
