"""Tests that batch registration matches sequential processing and that commits are idempotent."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.plans.registration import keyed_state, ledger
from rollbook.plans.registration.allocation import (
    MESSAGES,
    AllocationPolicy,
    register_batch,
)
from rollbook.plans.registration.audit import registration_audit
from rollbook.plans.registration.overflow import overflow_seat_offers
from rollbook.plans.registration.promotion import promote_waitlist
from rollbook.sources.store import Store
from rollbook.sources.tables import open_working_store
from tests.datasets import (
    course,
    make_df,
    make_dataset,
    make_dirty_dataset,
    request,
    collect_sorted,
    student,
    make_valid_dataset,
)
from tests.desk import sort_by_request_time, sort_by_arrival_time, register_sequentially

DAY = date(2026, 5, 1)
FULL_COURSE_ENROLLMENTS = [(n, n, 1, None, DAY) for n in range(1, 6)]
DECISION_COLUMNS = ("request_id", "outcome", "priority", "new_row_id")

students = st.sampled_from([None, 99, *range(1, 9)])
courses = st.sampled_from([None, 99, 1, 1, 2, 2])


def run_registration(spark, requests, terms=AllocationPolicy(), **overrides):
    tables = make_dataset(
        spark, **make_valid_dataset(registration_request=requests, **overrides)
    )
    return [
        row[1:]
        for row in collect_sorted(
            register_batch(spark, tables, terms), *DECISION_COLUMNS[:3]
        )
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    capacities=st.tuples(st.integers(-1, 5), st.none() | st.integers(0, 3)),
    held=st.lists(st.tuples(students, courses, st.booleans()), max_size=8),
    asked=st.lists(
        st.tuples(students, courses, st.integers(0, 3)), min_size=20, max_size=50
    ),
    limit=st.integers(0, 3),
)
def test_batch_registration_matches_sequential_processing(
    spark, capacities, held, asked, limit
):
    overrides = {
        "course": [
            course(n, capacity=capacity) for n, capacity in enumerate(capacities, 1)
        ],
        "enrollment": [
            (n, s, c, None, DAY)
            for n, (s, c, is_enrolled) in enumerate(held)
            if is_enrolled
        ],
        "waitlist": [
            (n, s, c, DAY, 1)
            for n, (s, c, is_enrolled) in enumerate(held)
            if not is_enrolled
        ],
    }
    requests = [request(request_id, *fields) for request_id, fields in enumerate(asked)]
    expected = register_sequentially(
        make_valid_dataset(**overrides), sort_by_request_time(requests), limit
    )
    decisions = run_registration(
        spark,
        requests + requests[:3],
        AllocationPolicy(waitlist_limit=limit),
        **overrides
    )
    assert decisions == [row[1:3] for row in expected]


def test_enrolls_then_waitlists_then_rejects_and_handles_repeat_requests(spark):
    decisions = run_registration(spark, [request(n, n % 22 + 1, 1) for n in range(44)])
    assert decisions == [
        *[("ENROLLED", None)] * 5,
        *[("WAITLISTED", priority) for priority in range(1, 16)],
        *[("REJECTED_FULL", None)] * 2,
        *[("ALREADY_ENROLLED", None)] * 5,
        *[("ALREADY_WAITLISTED", None)] * 15,
        *[("REJECTED_FULL", None)] * 2,
    ]


def test_waitlist_priority_uses_row_count_not_max_priority(spark):
    waitlist_rows = [(1, 6, 1, DAY, 1), (2, 7, 1, DAY, 7)]
    decisions = run_registration(
        spark,
        [request(1, 8, 1)],
        enrollment=FULL_COURSE_ENROLLMENTS,
        waitlist=waitlist_rows,
    )
    assert decisions == [("WAITLISTED", 3)]


@pytest.mark.parametrize(
    "capacity", [985, 986], ids=["cut early", "too long to cut early"]
)
def test_large_course_fills_to_capacity(spark, capacity):
    ids = range(capacity + 20)
    decisions = run_registration(
        spark,
        [request(n, n, 1) for n in ids],
        course=[course(1, capacity=capacity)],
        student=[student(n) for n in ids],
    )
    expected = ["ENROLLED"] * capacity + ["WAITLISTED"] * 15 + ["REJECTED_FULL"] * 5
    assert [outcome for outcome, _ in decisions] == expected


def test_invalid_requests_do_not_consume_capacity(spark):
    unknown_student_requests = [request(n, -n, 1) for n in range(50)]
    decisions = run_registration(spark, [*unknown_student_requests, request(50, 1, 1)])
    assert [outcome for outcome, _ in decisions] == ["STUDENT_NOT_FOUND"] * 50 + [
        "ENROLLED"
    ]


def test_enrollment_in_same_batch_does_not_satisfy_prerequisite(spark):
    decisions = run_registration(
        spark,
        [request(1, 2, 1), request(2, 2, 2), request(3, 1, 2)],
        AllocationPolicy(require_prerequisites=True),
        enrollment=FULL_COURSE_ENROLLMENTS[:1],
        course_prerequisite=[(2, 1), (2, 2)],
    )
    assert [outcome for outcome, _ in decisions] == [
        "ENROLLED",
        "MISSING_PREREQUISITE",
        "ENROLLED",
    ]


def test_restart_before_commit_applies_each_batch_exactly_once(
    spark, tmp_path, either_size
):
    data = make_dirty_dataset(seed=2)
    requests = sort_by_arrival_time(data["registration_request"])
    batches = {"first": requests[:300], "second": requests[250:]}
    batch_dfs = {
        name: make_df(spark, "registration_request", rows)
        for name, rows in batches.items()
    }

    interrupted_store = open_working_store(
        spark, make_dataset(spark, **data), tmp_path, ledger.BASE_TABLES
    )
    ledger.apply_batch(interrupted_store, batch_dfs["first"], "first")
    ledger.stage_batch(interrupted_store, batch_dfs["second"], "second")
    restarted_store = Store(spark, tmp_path)
    applied = [
        ledger.apply_batch(restarted_store, df, name) for name, df in batch_dfs.items()
    ]

    store = Store(spark, tmp_path)
    expected = register_sequentially(
        data,
        sort_by_request_time(batches["first"])
        + sort_by_request_time(batches["second"]),
    )
    assert applied == [False, True]
    assert collect_sorted(store[ledger.DECISIONS_TABLE], *DECISION_COLUMNS) == expected
    assert {row[1] for row in expected} == set(MESSAGES) - {"MISSING_PREREQUISITE"}
    student_course_by_request = {row[0]: row[1:3] for row in requests}
    for table, outcome in [("enrollment", "ENROLLED"), ("waitlist", "WAITLISTED")]:
        inserted_rows = [
            (row[3], *student_course_by_request[row[0]])
            for row in expected
            if row[1] == outcome
        ]
        stored_rows = [row[:3] for row in collect_sorted(store[table])]
        assert stored_rows == sorted([row[:3] for row in data[table]] + inserted_rows)


@pytest.mark.parametrize("summarised", [False, True])
def test_range_partitioned_tables_produce_same_decisions(spark, tmp_path, summarised):
    ids = [n << 20 for n in range(1, 5)]
    data = make_valid_dataset(
        course=[course(course_id, capacity=2) for course_id in ids],
        student=[student(student_id) for student_id in ids],
        enrollment=[
            (n, entity_id, entity_id, None, DAY) for n, entity_id in enumerate(ids)
        ],
    )
    store = open_working_store(
        spark, make_dataset(spark, **data), tmp_path, ledger.BASE_TABLES
    )
    keyed_state.prepare(store)
    if not summarised:
        store.drop(keyed_state.COUNTS_TABLE)
    assert sorted(store.folders("enrollment")) == ["1", "2", "3", "4"]

    first_batch = [request(1, ids[1], ids[0])]
    second_batch = [
        request(2, ids[2], ids[0]),
        request(3, ids[1], ids[0]),
        request(4, ids[0], ids[1]),
    ]
    for name, rows in {"first": first_batch, "second": second_batch}.items():
        ledger.apply_batch(store, make_df(spark, "registration_request", rows), name)
    assert collect_sorted(
        store[ledger.DECISIONS_TABLE], *DECISION_COLUMNS
    ) == register_sequentially(data, first_batch + second_batch)
    assert [store.read("enrollment", [partition]).count() for partition in "1234"] == [
        2,
        2,
        1,
        1,
    ]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path, monkeypatch):
    tables = make_dataset(spark, **make_valid_dataset())
    store = open_working_store(
        spark, tables, tmp_path, [*ledger.BASE_TABLES, "semester"]
    )
    requests_df = make_df(
        spark, "registration_request", [request(n, n, 1) for n in range(1, 8)]
    )
    original_append = store.append

    def fail_on_waitlist(name, *args, **kwargs):
        if name == "waitlist":
            raise OSError("disk full")
        original_append(name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "append", fail_on_waitlist)
        ledger.apply_batch(store, requests_df, "only")
    assert collect_sorted(ledger.seats_and_waitlists(spark, tmp_path))[0] == (
        1,
        0,
        0,
        5,
        "Open",
    )
    assert ledger.apply_batch(store, requests_df, "only")
    assert collect_sorted(ledger.seats_and_waitlists(spark, tmp_path))[0] == (
        1,
        5,
        2,
        0,
        "Full",
    )


def test_promotion_moves_waitlist_entries_to_enrollment_and_is_idempotent(
    spark, tmp_path
):
    waitlist_rows = [
        (1, 9, 1, DAY, 3),
        (2, 8, 1, DAY, 2),
        (3, 8, 1, DAY, 9),
        (4, 1, 1, DAY, 1),
    ]
    tables = make_dataset(
        spark,
        **make_valid_dataset(
            enrollment=FULL_COURSE_ENROLLMENTS[:4], waitlist=waitlist_rows
        )
    )
    today = date(2026, 6, 26)
    assert collect_sorted(promote_waitlist(spark, tables, tmp_path)) == [
        (2, 8, 1, today, 5)
    ]
    assert collect_sorted(promote_waitlist(spark, tables, tmp_path)) == []
    store = Store(spark, tmp_path)
    assert collect_sorted(store["enrollment"]) == [
        *FULL_COURSE_ENROLLMENTS[:4],
        (5, 8, 1, None, today),
    ]
    assert collect_sorted(store["waitlist"], "waitlist_id") == [(1,), (4,)]


def test_audit_detects_each_inconsistency_between_tables_and_decisions(spark, tmp_path):
    store = open_working_store(
        spark, make_dataset(spark, **make_valid_dataset()), tmp_path, ledger.BASE_TABLES
    )
    requests_df = make_df(
        spark, "registration_request", [request(n, n, 1) for n in range(1, 9)]
    )
    ledger.apply_batch(store, requests_df, "only")

    def get_violations(terms=AllocationPolicy(), **overrides):
        violations_df = registration_audit(spark, {**store, **overrides}, terms).where(
            "violations > 0"
        )
        return dict(collect_sorted(violations_df, "law", "violations"))

    regraded_df = store["enrollment"].unionByName(
        make_df(spark, "enrollment", [(6, 1, 1, 1, DAY)])
    )
    assert get_violations(enrollment=regraded_df) == {}

    decisions_df = store[ledger.DECISIONS_TABLE]
    corrupted_tables = {
        "enrollment": store["enrollment"].where("student_id <> 1"),
        "waitlist": store["waitlist"].where("student_id <> 6"),
        ledger.DECISIONS_TABLE: decisions_df.unionByName(
            decisions_df.where("request_id = 2")
        ),
    }
    assert get_violations(**corrupted_tables) == dict.fromkeys(
        [
            "decided_once",
            "granted_once",
            "seat_stored",
            "place_stored",
            "full_when_refused",
        ],
        1,
    )
    reduced_capacity_df = make_df(spark, "course", [course(1, capacity=4)])
    capacity_violations = get_violations(
        AllocationPolicy(waitlist_limit=2), course=reduced_capacity_df
    )
    assert capacity_violations == {"within_capacity": 1, "within_limit": 1}


def test_open_seats_in_other_sections_are_offered_in_request_order(spark, either_size):
    sections = [
        course(n, course_name=name)
        for n, name in enumerate(["Maps", " MAPS", "maps "], 1)
    ]
    ineligible_sections = [
        course(4, course_name="Maps", semester_id=2),
        course(5, course_name="Maps", capacity=4),
    ]
    data = make_valid_dataset(
        course=sections + ineligible_sections,
        enrollment=[
            *FULL_COURSE_ENROLLMENTS,
            (6, 7, 2, None, DAY),
            (7, None, 2, None, DAY),
        ],
        waitlist=[(1, 8, 2, DAY, 1)],
        registration_request=[request(n, n % 30 + 1, 1) for n in range(60)],
    )
    offers_df = overflow_seat_offers(
        spark, make_dataset(spark, **data), AllocationPolicy(waitlist_limit=0)
    )
    expected = [(6, 2), (9, 2), *[(student_id, 3) for student_id in range(10, 15)]]
    assert collect_sorted(offers_df) == [
        (student_id - 1, student_id, 1, offered_course_id)
        for student_id, offered_course_id in expected
    ]
