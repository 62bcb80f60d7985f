"""Tests that the large-batch path matches the small-batch path while shuffling less data."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from rollbook.operators.portions import ROWS_PER_TASK_SETTING
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from rollbook.plans.registration import keyed_state, ledger
from rollbook.plans.registration.allocation import AllocationPolicy
from rollbook.sources.tables import open_tables, open_working_store
from tests.datasets import (
    make_df,
    make_dataset,
    request,
    collect_sorted,
    make_valid_dataset,
)
from tests.desk import register_sequentially
from tests.scans import get_metric_per_task, collect_task_metrics


def measure_shuffle_ratio(
    spark, dataset_dir, configure, log_dir, prepare_store, *batch_filters
):
    """Assert both batch paths agree and return the large-to-small ratio of shuffle bytes."""
    requests_df = open_tables(spark, dataset_dir)["registration_request"]
    shuffle_bytes = []
    results = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    for rows_per_task in (10**6, 10):
        configure({ROWS_PER_TASK_SETTING: rows_per_task})
        store, tasks = (
            open_working_store(spark, dataset_dir, None, ledger.BASE_TABLES),
            [],
        )
        prepare_store(store)
        for batch_id, predicate in enumerate(batch_filters):
            apply_batch = partial(
                ledger.apply_batch, store, requests_df.where(predicate), str(batch_id)
            )
            tasks += collect_task_metrics(
                spark, log_dir / f"{rows_per_task}-{batch_id}", apply_batch
            )
        shuffle_bytes.append(sum(get_metric_per_task(tasks, "Shuffle Bytes Written")))
        results.append(
            [
                collect_sorted(store[name])
                for name in (ledger.DECISIONS_TABLE, *ledger.OUTCOME_BY_TABLE)
            ]
        )
    assert results[0] == results[1] and all(results[0])
    return shuffle_bytes[1] / shuffle_bytes[0]


def test_large_micro_batch_shuffles_less(spark, crowded, configure, tmp_path):
    assert (
        measure_shuffle_ratio(
            spark, crowded, configure, tmp_path, keyed_state.prepare, "true"
        )
        < 0.8
    )


def test_large_micro_batches_handle_duplicates_nulls_and_replays(
    spark, messy, configure, tmp_path
):
    measure_shuffle_ratio(
        spark, messy, configure, tmp_path, keyed_state.prepare, "course_id < 9", "true"
    )


def test_large_batch_on_unsorted_tables_shuffles_less(
    spark, crowded, configure, tmp_path
):
    assert (
        measure_shuffle_ratio(
            spark, crowded, configure, tmp_path, lambda store: None, "true"
        )
        < 0.8
    )


def test_large_batches_on_unsorted_tables_handle_dirty_data(
    spark, messy, configure, tmp_path
):
    measure_shuffle_ratio(
        spark, messy, configure, tmp_path, lambda store: None, "course_id < 9", "true"
    )


def test_large_batch_shuffles_ids_once_and_rows_twice(
    spark, crowded, configure, tmp_path
):
    configure({ROWS_PER_TASK_SETTING: 4000, "spark.sql.autoBroadcastJoinThreshold": -1})
    requests_df = open_tables(spark, crowded)["registration_request"]
    store = open_working_store(spark, crowded, None, ledger.BASE_TABLES)
    tasks = collect_task_metrics(
        spark, tmp_path / "log", lambda: ledger.apply_batch(store, requests_df, "1")
    )
    assert store[ledger.DECISIONS_TABLE].count() == 12_000
    # Students and the requested courses' rosters add fewer records than a fourth batch shuffle.
    assert sum(get_metric_per_task(tasks, "Shuffle Records Written")) < 4 * 12_000


@pytest.mark.parametrize(
    "terms, most_ids",
    [
        (AllocationPolicy(), ledger.MAX_BROADCAST_IDS),
        (AllocationPolicy("received_at", 2), 0),
    ],
)
def test_large_batch_skew_handling_preserves_decisions(
    spark, messy, configure, monkeypatch, terms, most_ids
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_IDS", most_ids)
    requests_df = open_tables(spark, messy)["registration_request"]
    results = []
    group_sizes = [
        size for _, size in requests_df.groupBy("course_id").count().collect()
    ]
    assert min(group_sizes) < 50 < max(group_sizes) / 2
    for settings in ({}, {ROWS_PER_TASK_SETTING: 100, GROUP_LIMIT_SETTING: 50}):
        configure(settings)
        store = open_working_store(spark, messy, None, ledger.BASE_TABLES)
        ledger.apply_batch(store, requests_df, "all", terms)
        results.append(
            [
                collect_sorted(store[name])
                for name in (ledger.DECISIONS_TABLE, *ledger.OUTCOME_BY_TABLE)
            ]
        )
    assert results[0] == results[1] and results[0][0]


@pytest.mark.parametrize("rows_per_task", [2, 1000], ids=["large", "small"])
def test_batch_reads_source_once(spark, configure, rows_per_task):
    configure({ROWS_PER_TASK_SETTING: rows_per_task})
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    requests_df = make_df(
        spark, "registration_request", [request(n, n, 1) for n in (1, 2, 3, 3)]
    )
    store = open_working_store(
        spark, make_dataset(spark, **make_valid_dataset()), None, ledger.BASE_TABLES
    )
    ledger.apply_batch(store, requests_df.where(counting_udf("request_id")), "only")
    assert collect_sorted(
        store[ledger.DECISIONS_TABLE], "request_id", "new_row_id"
    ) == [(1, 1), (2, 2), (3, 3)]
    assert read_count.value == 4


def test_large_batch_deduplicates_by_request_id(spark, configure):
    def apply_and_collect(batch_id, rows):
        ledger.apply_batch(
            store, make_df(spark, "registration_request", rows), batch_id
        )
        decisions_df = (
            store[ledger.DECISIONS_TABLE]
            .where(F.col("batch_id") == batch_id)
            .fillna(0, "request_id")
        )
        return collect_sorted(decisions_df, "request_id", "outcome", "new_row_id")

    configure({ROWS_PER_TASK_SETTING: 2})
    store = open_working_store(
        spark, make_dataset(spark, **make_valid_dataset()), None, ledger.BASE_TABLES
    )
    duplicates = [request(1, 1, 1), request(1, 2, 2), *[request(2, None, None)] * 2]
    assert apply_and_collect("first", duplicates + [request(None, None, 1)] * 2) == [
        (0, "STUDENT_NOT_FOUND", None),
        (1, "ENROLLED", 1),
        (2, "COURSE_NOT_FOUND", None),
    ]
    assert (
        apply_and_collect("again", duplicates) == apply_and_collect("empty", []) == []
    )
    assert apply_and_collect("last", [*duplicates, request(3, 3, 1)]) == [
        (3, "ENROLLED", 2)
    ]


def test_large_micro_batch_computes_decisions_once(
    spark, crowded, configure, monkeypatch
):
    configure({ROWS_PER_TASK_SETTING: 4000})
    decision_count = spark.sparkContext.accumulator(0)
    original_fn = ledger.answer_by_course
    counting_filter = F.udf(
        lambda _: decision_count.add(1) is None, "boolean"
    ).asNondeterministic()("outcome")
    monkeypatch.setattr(
        ledger,
        "answer_by_course",
        lambda *args: original_fn(*args).where(counting_filter),
    )
    store = open_working_store(spark, crowded, None, ledger.BASE_TABLES)
    keyed_state.prepare(store)
    requests_df = open_tables(spark, crowded)["registration_request"]
    ledger.apply_batch(store, requests_df, "only", AllocationPolicy("received_at"))
    assert decision_count.value == store[ledger.DECISIONS_TABLE].count() == 12_000


def test_large_batch_ids_stay_sequential_when_all_none_or_some_requests_succeed(
    spark, configure
):
    configure({ROWS_PER_TASK_SETTING: 2})
    data = make_valid_dataset(enrollment=[(-3, None, 2, None, None)])
    store = open_working_store(
        spark, make_dataset(spark, **data), None, ledger.BASE_TABLES
    )
    batches = [
        [request(n, n, 1) for n in (1, 2, 3)],
        [request(4, None, 1), request(5, 1, None), request(6, 1, 1)],
        [request(n, n % 7 + 1, 1) for n in range(7, 21)],
    ]
    for batch_id, rows in enumerate(batches):
        ledger.apply_batch(
            store, make_df(spark, "registration_request", rows), str(batch_id)
        )
    actual = collect_sorted(
        store[ledger.DECISIONS_TABLE], "request_id", "outcome", "priority", "new_row_id"
    )
    assert actual == register_sequentially(
        data, [row for rows in batches for row in rows]
    )
    assert [store.next_id(name, f"{name}_id") for name in ledger.OUTCOME_BY_TABLE] == [
        3,
        3,
    ]
