"""Tests that small batches look up state by key, so rows read do not scale with table size."""

from datetime import date
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.plans.maintenance.grade_postings import merge_postings
from rollbook.plans.registration import keyed_state, ledger
from rollbook.plans.registration.allocation import AllocationPolicy, register_batch
from rollbook.plans.registration.promotion import promote_waitlist
from rollbook.sources import merge
from rollbook.sources.housekeeping import compact
from rollbook.sources.key_ranges import (
    MAX_RANGES,
    covering_ranges,
    in_ranges,
    build_scan_filters,
)
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch
from rollbook.sources.store import Store
from rollbook.sources.tables import open_working_store
from rollbook.streaming import enrollments, registration
from tests import datasets
from tests.datasets import make_df, make_dataset, request, collect_sorted
from tests.desk import sort_by_arrival_time, register_sequentially
from tests.feeds import StreamHarness
from tests.scans import rows_read

DAY = date(2026, 5, 1)
TABLE_SIZES = (4_000, 40_000)
ROWS_PER_PAGE = 1024

id_strategy = st.integers(-(2**63), 2**63 - 1) | st.integers(-20, 20)


@given(st.lists(id_strategy, max_size=8), st.integers(1, 4))
def test_ranges_cover_all_ids_with_minimal_total_width(ids, max_ranges):
    ranges, ids = covering_ranges(np.array(ids, np.int64), max_ranges), sorted(set(ids))
    assert len(ranges) <= max_ranges
    assert all(sum(low <= value <= high for low, high in ranges) == 1 for value in ids)
    gaps = [high - low - 1 for low, high in zip(ids, ids[1:])]
    max_skipped = max(map(sum, combinations(gaps, min(max_ranges - 1, len(gaps)))))
    assert (
        sum(high - low + 1 for low, high in ranges)
        == len(ids) + sum(gaps) - max_skipped
    )


@pytest.mark.parametrize(
    "ranges", [[], [(3, 3)], [(-(2**63), -8), (0, 1), (5, 5), (9, 12), (19, 2**63 - 1)]]
)
def test_range_filter_matches_only_ids_in_ranges(spark, ranges):
    expected = [
        (n,) for n in range(-20, 30) if any(low <= n <= high for low, high in ranges)
    ]
    assert (
        collect_sorted(spark.range(-20, 30).where(in_ranges("id", ranges))) == expected
    )


@pytest.mark.parametrize(
    "count, most, scans", [(0, 4, 1), (400, 0, 1), (400, 2, 2), (400, 9, 4)]
)
def test_scan_filters_are_disjoint_and_cover_all_keys(spark, count, most, scans):
    grid_df = spark.range(4000).selectExpr(
        "id DIV 1000 - 2 AS a", "id % 1000 - 500 AS b"
    )
    sampled_ids = np.random.default_rng(1).choice(4000, count, replace=False).repeat(2)
    keys = np.column_stack([sampled_ids // 1000 - 2, sampled_ids % 1000 - 500])
    filters = build_scan_filters(grid_df.columns, keys, most)
    flagged_df = grid_df.select(
        "*", *(predicate.alias(f"scan_{n}") for n, predicate in enumerate(filters))
    )
    match_counts = {(a, b): sum(matches) for a, b, *matches in flagged_df.collect()}
    assert len(filters) == scans and max(match_counts.values()) == min(count, 1)
    assert all(match_counts[a, b] == 1 for a, b in keys.tolist())


@pytest.fixture(scope="module")
def pairs(spark, tmp_path_factory):
    """Return a store of one million unsorted (course_id, student_id) pairs.

    The rows are appended in three batches and compacted. A third belong to course 0.
    """
    store = Store(spark, tmp_path_factory.mktemp("pairs"))
    pairs_df = spark.range(1_000_000).selectExpr(
        "IF(id % 3 = 0, 0, pmod(hash(id), 50000)) + 0L AS course_id", "id AS student_id"
    )
    for bucket in range(3):
        bucket_df = pairs_df.where(f"pmod(hash(student_id, 1), 3) = {bucket}")
        store.append(
            "pairs", bucket_df, Layout.by_id_range(*pairs_df.columns), partitions=["0"]
        )
    assert compact(store, "pairs") == 3
    return store


def measure_lookup_rows_read(store, keys_df, base_dir):
    """Assert that the lookup finds every pair in ``keys_df`` and return the number of rows read."""
    batch = Batch.written(keys_df, store.layout("pairs"))
    results = []
    matched_df = batch.read_touched(store, "pairs", *keys_df.columns)
    read_count = rows_read(
        store.spark,
        base_dir / "log",
        lambda: results.extend(collect_sorted(matched_df)),
    )
    assert results and results == collect_sorted(batch.rows)
    return read_count


def test_lookup_in_hot_course_reads_about_one_page_per_key(pairs, tmp_path):
    keys_df = pairs["pairs"].where("student_id IN (3, 500001, 999999)")
    assert measure_lookup_rows_read(pairs, keys_df, tmp_path) <= 5 * ROWS_PER_PAGE


def test_lookup_scans_id_clusters_when_ids_exceed_max_ranges(
    pairs, tmp_path, configure
):
    configure({"spark.sql.codegen.fallback": "false"})
    keys_df = pairs["pairs"].where(
        "course_id % 20000 BETWEEN 1 AND 400 AND student_id % 29 = 0"
    )
    assert keys_df.select("course_id").distinct().count() > 2 * MAX_RANGES
    assert measure_lookup_rows_read(pairs, keys_df, tmp_path) < 25_000


def test_scattered_lookup_reads_about_one_page_per_key(spark, tmp_path, monkeypatch):
    size = 9_000_000
    store = Store(spark, tmp_path / "store")
    key_exprs = (
        f"IF(id < {size // 3}, 0L, id DIV 20) AS course_id",
        "id AS student_id",
    )
    layout = Layout.by_id_range("course_id", "student_id")
    store.append(
        "pairs", spark.range(size).selectExpr(*key_exprs), layout, partitions=["0"]
    )
    keys_df = spark.range(0, size, size // 1000).selectExpr(*key_exprs)
    assert measure_lookup_rows_read(store, keys_df, tmp_path) <= 1050 * ROWS_PER_PAGE
    monkeypatch.setattr(merge, "MAX_SCANS", 1)
    assert measure_lookup_rows_read(store, keys_df, tmp_path / "store") > size / 2


def seats(num_courses):
    """Return six enrollment rows per student, ordered by student, with a third in course 1."""
    student_course_pairs = (
        (n, 1 if k < 2 else (n * 7 + k * 131) % num_courses + 1)
        for n in range(1, num_courses + 1)
        for k in range(6)
    )
    return [
        (row_id, *pair, 1, DAY) for row_id, pair in enumerate(student_course_pairs, 1)
    ]


@pytest.mark.parametrize("prerequisites", [False, True])
def test_request_micro_batch_reads_do_not_scale_with_table_size(
    spark, tmp_path, prerequisites
):
    def measure_micro_batch_reads(size):
        ids = range(1, size + 1)
        harness = StreamHarness(spark, tmp_path / str(size))
        data = datasets.make_valid_dataset(
            course=[datasets.course(n) for n in ids],
            student=[datasets.student(n) for n in ids],
            course_prerequisite=[(n, 1) for n in ids],
            enrollment=seats(size),
            waitlist=[(n, n, n * 11 % size + 1, DAY, 1) for n in ids],
        )
        policy = AllocationPolicy(require_prerequisites=prerequisites)
        extracts = datasets.write_dataset(harness.folder, **data)
        open_working_store(
            spark, extracts, harness.store_dir, ledger.get_required_tables(policy)
        )
        feed = harness.feed("registration_request")
        start_stream = partial(registration.start_registration, feed, terms=policy)
        backlog = [request(n, n, n * 13 % size + 1) for n in ids]
        edge_cases = [(2, 2), (size // 2, 1), (size, size), (2, size), (2, None)]
        micro_batch = [
            backlog[0],
            *(
                request(size + n, *pair, second=9)
                for n, pair in enumerate(edge_cases, 1)
            ),
        ]
        harness.deliver(start_stream, registration_request=backlog)
        process_batch = partial(
            harness.deliver, start_stream, registration_request=micro_batch
        )
        read_count = rows_read(spark, harness.folder / "log", process_batch)
        decisions_df = Store(spark, harness.store_dir)[ledger.DECISIONS_TABLE]
        actual = collect_sorted(
            decisions_df, "request_id", "outcome", "priority", "new_row_id"
        )
        assert actual == register_sequentially(data, backlog + micro_batch)
        return read_count

    small_table_reads, large_table_reads = map(measure_micro_batch_reads, TABLE_SIZES)
    assert (
        large_table_reads < 1.3 * small_table_reads
        and large_table_reads < TABLE_SIZES[1]
    )


@pytest.mark.parametrize("job", ["gpa", "conversion", "postings"])
def test_grade_batch_reads_do_not_scale_with_state_size(spark, tmp_path, job):
    def measure_batch_reads(size):
        harness = StreamHarness(spark, tmp_path / str(size))
        tables = make_dataset(spark, **datasets.make_valid_dataset())
        waitlist_feed, enrollment_feed = map(harness.feed, ("waitlist", "enrollment"))
        streams = {
            "gpa": partial(enrollments.start_student_gpa, enrollment_feed, tables),
            "conversion": partial(
                enrollments.start_waitlist_conversion, waitlist_feed, enrollment_feed
            ),
        }

        def process_batch(rows):
            if job in streams:
                harness.deliver(streams[job], enrollment=rows)
            else:
                merge_postings(
                    Store(spark, harness.store_dir), make_df(spark, "enrollment", rows)
                )

        process_batch(seats(size))
        grade_updates = [(10 * size + n, n, 1, 2, DAY) for n in (1, size // 2)]
        return rows_read(
            spark, harness.folder / "log", partial(process_batch, grade_updates)
        )

    small_state_reads, large_state_reads = map(measure_batch_reads, TABLE_SIZES)
    assert large_state_reads < 1.3 * small_state_reads


def test_keyed_state_prerequisite_checks_match_batch_registration(
    spark, tmp_path, either_size
):
    data = datasets.make_dirty_dataset(seed=5)
    policy = AllocationPolicy(order_by="received_at", require_prerequisites=True)
    tables = make_dataset(spark, **data)
    sorted_requests = sort_by_arrival_time(data["registration_request"])
    store = open_working_store(
        spark, tables, tmp_path, ledger.get_required_tables(policy)
    )
    keyed_state.prepare(store, policy)
    for batch_id, rows in enumerate([sorted_requests[:8], sorted_requests[8:]]):
        ledger.apply_batch(
            store, make_df(spark, "registration_request", rows), str(batch_id), policy
        )
    expected = collect_sorted(
        register_batch(spark, tables, policy), "request_id", "outcome"
    )
    assert (
        collect_sorted(store[ledger.DECISIONS_TABLE], "request_id", "outcome")
        == expected
    )
    assert (
        keyed_state.are_summaries_current(store)
        and "MISSING_PREREQUISITE" in dict(expected).values()
    )


def test_keyed_state_is_rebuilt_after_waitlist_promotion(spark, tmp_path):
    tables = make_dataset(
        spark, **datasets.make_valid_dataset(waitlist=[(1, 9, 1, DAY, 1)])
    )
    store = open_working_store(spark, tables, tmp_path, ledger.BASE_TABLES)
    with store.transaction():
        keyed_state.prepare(store)
    assert promote_waitlist(spark, tables, tmp_path).count() == 1
    store = Store(spark, tmp_path)
    assert not keyed_state.are_summaries_current(store)
    keyed_state.prepare(store)
    assert store.layout("waitlist") == keyed_state.LAYOUTS["waitlist"]
    assert collect_sorted(store[keyed_state.COUNTS_TABLE].where("course_id = 1")) == [
        (1, 5, 1, 0)
    ]
