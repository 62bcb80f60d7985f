"""Test that streaming output is unaffected by batch boundaries, duplicates, late data or replays."""

from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators.portions import ROWS_PER_TASK_SETTING
from rollbook.plans.maintenance.seat_status import SEAT_STATUS_TABLE
from rollbook.plans.registration.ledger import BASE_TABLES, DECISIONS_TABLE
from rollbook.plans.registration.receipts import get_stored_decisions
from rollbook.policy import REPORT_TIME
from rollbook.sources import merge
from rollbook.sources.store import Store
from rollbook.sources.tables import open_working_store
from rollbook.streaming import enrollments, intake, registration, runner, traffic
from tests import datasets
from tests.datasets import (
    REGISTRATION_OPENS_AT,
    make_dataset,
    make_dirty_dataset,
    request,
    collect_sorted,
    make_valid_dataset,
)
from tests.desk import sort_by_arrival_time, register_sequentially
from tests.feeds import StreamHarness
from tests.scans import rows_read

DAY = date(2026, 5, 1)


@pytest.fixture
def harness(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def tables(spark):
    return make_dataset(spark, **make_valid_dataset())


def test_registration_processes_requests_in_arrival_order(spark, harness):
    data = make_dirty_dataset(seed=3)
    requests = sort_by_arrival_time(data["registration_request"])
    open_working_store(
        spark, make_dataset(spark, **data), harness.store_dir, BASE_TABLES
    )
    start = partial(
        registration.start_registration, harness.feed("registration_request")
    )
    for batch in (requests[:200], [], requests[200:] + requests[:20]):
        store = harness.deliver(start, registration_request=batch)
    decisions = collect_sorted(
        store[DECISIONS_TABLE], "request_id", "outcome", "priority", "new_row_id"
    )
    assert decisions == register_sequentially(data, requests)


@pytest.fixture(params=[False, True], ids=["before commit", "after commit"])
def power_cut(request, monkeypatch):
    """Return a context manager that fails a stream at commit, so Spark replays the micro-batch."""
    original_commit = Store.commit

    def failing_commit(store, *args):
        if request.param:
            original_commit(store, *args)
        raise OSError("power cut")

    @contextmanager
    def inject_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_commit_failure


def test_registration_batch_replay_is_idempotent(spark, harness, tables, power_cut):
    requests = [request(n, n % 25 + 1, 1, second=n) for n in range(30)]
    open_working_store(spark, tables, harness.store_dir, BASE_TABLES)
    start = partial(
        registration.start_registration, harness.feed("registration_request")
    )
    with power_cut():
        harness.deliver(start, registration_request=requests[:8])
    store = harness.deliver(start, registration_request=requests[8:])
    decisions = collect_sorted(
        store[DECISIONS_TABLE], "request_id", "outcome", "priority", "new_row_id"
    )
    assert decisions == register_sequentially(make_valid_dataset(), requests)
    assert (store["enrollment"].count(), store["waitlist"].count()) == (5, 15)


def test_seat_counts_are_recomputed_only_after_external_enrollments(
    spark, harness, tables
):
    open_working_store(spark, tables, harness.store_dir, BASE_TABLES)
    start = partial(
        registration.start_registration, harness.feed("registration_request")
    )
    harness.deliver(start, registration_request=[request(1, 1, 1)])
    store = harness.deliver(start, registration_request=[request(2, 2, 1)])
    rows_written = {
        name: count
        for name, count in datasets.count_latest_version_rows(store).items()
        if count
    }
    assert rows_written == {
        "enrollment": 1,
        DECISIONS_TABLE: 1,
        "registration_count": 1,
    }
    with store.transaction():
        external_enrollments = [(n, n, 1, None, DAY) for n in (3, 4, 5)]
        store.append(
            "enrollment", datasets.make_df(spark, "enrollment", external_enrollments)
        )
    store = harness.deliver(start, registration_request=[request(6, 6, 1)])
    last_decision = collect_sorted(
        get_stored_decisions(store), "request_id", "message"
    )[-1]
    assert last_decision == (6, "Course is full; you have been added to the waitlist.")


@pytest.mark.parametrize("stream", ["seats", "gpa", "sessions", "conversion"])
def test_single_row_batch_has_bounded_write_amplification(spark, harness, stream):
    ids = range(1, 300)
    tables = make_dataset(
        spark, **make_valid_dataset(course=[datasets.course(n) for n in ids])
    )
    enrollment_feed, waitlist_feed, request_feed = map(
        harness.feed, ("enrollment", "waitlist", "registration_request")
    )
    start = {
        "seats": partial(
            enrollments.start_seat_status, enrollment_feed, tables, as_of=REPORT_TIME
        ),
        "gpa": partial(enrollments.start_student_gpa, enrollment_feed, tables),
        "sessions": partial(traffic.start_sessions, request_feed),
        "conversion": partial(
            enrollments.start_waitlist_conversion, waitlist_feed, enrollment_feed
        ),
    }[stream]
    harness.deliver(
        start,
        enrollment=[(n, n, n, 1, DAY) for n in ids],
        waitlist=[(n, n, 1, DAY, 1) for n in ids],
        registration_request=[request(n, n, n) for n in ids],
    )
    batch = {
        "enrollment": [(300, 7, 1, 2, DAY)],
        "registration_request": [request(300, 7, 1, 60)],
    }
    assert (
        0
        < max(
            datasets.count_latest_version_rows(harness.deliver(start, **batch)).values()
        )
        <= 3
    )


def test_failed_batch_is_counted_exactly_once(harness, tables, power_cut):
    feed = harness.feed("enrollment")
    start = partial(enrollments.start_seat_status, feed, tables, as_of=REPORT_TIME)
    harness.deliver(start, enrollment=[(1, 1, 1, None, DAY), (2, 1, 99, None, DAY)])
    with power_cut():
        harness.deliver(
            start, enrollment=[(n, None, 1, None, None) for n in range(3, 8)]
        )
    seat_status_df = harness.deliver(start)[SEAT_STATUS_TABLE].drop(
        "capacity", "end_date"
    )
    assert collect_sorted(seat_status_df) == [
        (1, 6, DAY, -1, "Full"),
        (2, 0, None, 5, "Open"),
    ]


def test_micro_batches_keep_aqe_enabled_and_compact_output(harness, monkeypatch):
    def process_batch(store, batch_df, _):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        store.append("log", batch_df)

    def start(store_dir, trigger):
        return runner.start_stream(feed, store_dir, "log", process_batch, trigger)

    feed = harness.feed("department")
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PARTITION", 2)
    for department_id in range(4):
        store = harness.deliver(start, department=[(department_id, "")])
    assert store["log"].count() == 4 and len(store.paths("log")) <= 2


def test_intake_ingests_each_request_exactly_once(harness, tables):
    start = partial(intake.start_intake, harness.feed("registration_request"), tables)
    first_batch = [request(1, 1, 1, delay=-1), request(2, None, 99), request(3, 99, 99)]
    harness.deliver(start, registration_request=first_batch + first_batch)
    second_batch = [request(4, 99, 1), request(5, 1, 1, second=86_400, delay=0.5)]
    store = harness.deliver(start, registration_request=second_batch + first_batch)
    assert collect_sorted(
        intake.read_intake_log(store), "request_id", "route", "delay_micros"
    ) == [
        (1, "ACCEPTED", -1_000_000),
        (2, "MISSING_ID", 0),
        (3, "UNKNOWN_COURSE", 0),
        (4, "UNKNOWN_STUDENT", 0),
        (5, "ACCEPTED", 500_000),
    ]
    assert sorted(store.folders(intake.LANDED_TABLE)) == ["2026-06-12", "2026-06-13"]
    folders = [path.split("/")[-2:] for path in store.paths(intake.LANDED_TABLE)]
    assert folders == [
        [intake.LANDED_TABLE, "day=2026-06-12"],
        [intake.LANDED_TABLE, "day=2026-06-13"],
    ]


def test_late_request_updates_its_windows(harness, tables):
    start = partial(traffic.start_windows, harness.feed("registration_request"), tables)
    on_time = request(1, 1, 1, second=1799, delay=600)
    harness.deliver(
        start, registration_request=[on_time, request(2, 1, None, second=16 * 3600)]
    )
    late = request(3, 1, 2, second=1800, delay=3 * 86_400)
    windows_df = harness.deliver(start, registration_request=[late, on_time])[
        traffic.WINDOW_TABLE
    ]
    assert [
        ((row[0] - REGISTRATION_OPENS_AT) / timedelta(hours=1), *row[1:])
        for row in collect_sorted(windows_df)
    ] == [
        (-0.5, 1, 1, 0),
        (0, 1, 1, 1),
        (0.5, 1, 0, 1),
        (15.5, None, 1, 0),
        (16, None, 1, 0),
    ]


def test_late_request_merges_two_sessions_across_midnight(harness):
    def deliver_and_collect(*requests):
        store = harness.deliver(start, registration_request=list(requests))
        return [
            (
                student_id,
                (start_ts - REGISTRATION_OPENS_AT).total_seconds(),
                (end_ts - REGISTRATION_OPENS_AT).total_seconds(),
                *counts,
            )
            for student_id, start_ts, end_ts, *counts in collect_sorted(
                store[traffic.SESSION_TABLE]
            )
        ]

    start = partial(traffic.start_sessions, harness.feed("registration_request"))
    old_session = (1, -200_000, -200_000, 1, 1)
    early = [
        request(0, 1, 1, -200_000),
        request(1, 1, 1, 57_000),
        request(2, 1, 1, 60_600),
    ]
    assert deliver_and_collect(*early) == [
        old_session,
        (1, 57_000, 57_000, 1, 1),
        (1, 60_600, 60_600, 1, 1),
    ]
    late = [
        request(3, 1, None, 58_800),
        request(4, 1, 2, 62_400.5),
        request(5, None, 1),
        early[2],
    ]
    assert deliver_and_collect(*late) == [
        old_session,
        (1, 57_000, 60_600, 3, 1),
        (1, 62_400.5, 62_400.5, 1, 1),
    ]


def test_small_batch_leaves_other_students_sessions_unchanged(harness):
    start = partial(traffic.start_sessions, harness.feed("registration_request"))
    harness.deliver(start, registration_request=[request(n, n, 1) for n in range(30)])
    store = harness.deliver(start, registration_request=[request(30, 7, 2, second=60)])
    sessions = collect_sorted(store[traffic.SESSION_TABLE], "student_id", "requests")
    assert sessions == [(n, 2 if n == 7 else 1) for n in range(30)]


def test_late_request_does_not_recompute_other_students_sessions(
    spark, harness, configure
):
    configure({ROWS_PER_TASK_SETTING: 5})
    start = partial(traffic.start_sessions, harness.feed("registration_request"))
    history = [request(n, n % 10, n) for n in range(2000)]
    harness.deliver(start, registration_request=history)
    new_requests = [request(2000 + n, n, 1, second=7200) for n in range(10)] + [
        request(3000, 10, 1)
    ]
    deliver = partial(harness.deliver, start, registration_request=new_requests)
    assert rows_read(spark, harness.folder / "log", deliver) < 2 * len(history)
    sessions = collect_sorted(
        Store(spark, harness.store_dir)[traffic.SESSION_TABLE], "requests"
    )
    assert sessions == [(1,)] * 11 + [(200,)] * 10


@pytest.mark.parametrize(
    "rows_per_task, most_ids",
    [(1000, 1000), (2, 1000), (2, 0)],
    ids=["small", "large", "shuffled"],
)
def test_sessionization_handles_duplicates_nulls_and_exact_gap_boundary(
    harness, configure, monkeypatch, rows_per_task, most_ids
):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", most_ids)
    start = partial(traffic.start_sessions, harness.feed("registration_request"))
    first_batch = [
        request(1, 1, 1),
        request(1, 1, 2),
        request(2, 2, None),
        request(3, None, 1),
    ]
    null_timestamp_requests = [(4, 1, 1, None, None), (5, 3, 1, None, None)]
    new_requests = [
        request(6, 1, 3, 1800),
        request(7, 2, 1, 1800.5),
        *[request(None, 4, 1)] * 2,
    ]
    for batch in (
        first_batch,
        [],
        first_batch,
        first_batch + null_timestamp_requests + new_requests,
    ):
        store = harness.deliver(start, registration_request=batch)
    sessions = collect_sorted(
        store[traffic.SESSION_TABLE], "student_id", "requests", "distinct_courses"
    )
    assert sessions == [(1, 2, 2), (2, 1, 0), (2, 1, 1), (4, 1, 1)]


def test_gpa_uses_highest_enrollment_id_regardless_of_arrival_order(harness, tables):
    def deliver_and_collect(*rows):
        return collect_sorted(
            harness.deliver(start, enrollment=list(rows))[enrollments.STUDENT_GPA_TABLE]
        )

    start = partial(enrollments.start_student_gpa, harness.feed("enrollment"), tables)
    other_student_row = (2, 1, 0, None)
    initial_gpas = deliver_and_collect(
        (5, 1, 1, 1, DAY), (6, 1, 2, 2, DAY), (7, 2, 99, 1, DAY)
    )
    assert initial_gpas == [(1, 2, 7, pytest.approx(3.335 * 3 / 7)), other_student_row]
    assert deliver_and_collect((4, 1, 1, 2, DAY), (8, 1, 2, None, DAY)) == [
        (1, 2, 3, 3.335),
        other_student_row,
    ]


def test_waitlist_rows_join_enrollments_across_batches(harness):
    def make_enrollment(enrollment_id, student_id, day_offset):
        return (enrollment_id, student_id, 1, None, DAY + timedelta(day_offset))

    def deliver_and_collect(**rows_by_table):
        conversion_df = harness.deliver(start, **rows_by_table)[
            enrollments.CONVERSION_TABLE
        ]
        return collect_sorted(
            conversion_df, "waitlist_id", "enrollment_id", "days_waited"
        )

    feeds = harness.feed("waitlist"), harness.feed("enrollment")
    start = partial(enrollments.start_waitlist_conversion, *feeds)
    waitlist_rows = [(1, 1, 1, DAY, 1), (2, 2, 1, DAY, 1), (9, 1, 1, None, 1)]
    first_result = deliver_and_collect(
        waitlist=waitlist_rows,
        enrollment=[make_enrollment(10, 3, 5), make_enrollment(11, 2, -1)],
    )
    assert first_result == [(1, None, None), (2, None, None)]
    enrollment_rows = [
        make_enrollment(12, 1, 0),
        make_enrollment(13, 1, 30),
        make_enrollment(14, 2, 31),
    ]
    second_result = deliver_and_collect(
        waitlist=[(3, 3, 1, DAY, 1)], enrollment=enrollment_rows
    )
    assert second_result == [(1, 12, 0), (1, 13, 30), (2, None, None), (3, 10, 5)]
