"""Tests that loading a large extract is split across many small tasks."""

import pytest

from rollbook.operators import constraints
from rollbook.operators.portions import ROWS_PER_TASK_SETTING
from rollbook.plans.loading.rebuild import rebuild_dataset
from rollbook.plans.loading.triage import refusal_root_causes
from rollbook.schema import EXTRACT_SPECS
from rollbook.sources import merge
from rollbook.sources.tables import open_tables
from tests.datasets import collect_sorted
from tests.scans import get_metric_per_task, collect_task_metrics


def run_with_small_tasks(job, spark, dataset_dir, configure, log_dir):
    configure({ROWS_PER_TASK_SETTING: 4000})
    results = []
    tasks = collect_task_metrics(
        spark, log_dir, lambda: results.extend(collect_sorted(job(spark, dataset_dir)))
    )
    assert max(get_metric_per_task(tasks, "Records Written")) < 5000
    return results


def test_rebuild_limits_rows_written_per_task(spark, crowded, configure, tmp_path):
    report = run_with_small_tasks(
        rebuild_dataset, spark, crowded, configure, tmp_path / "log"
    )
    assert ("enrollment", 24_000, 0, 8, 23_992) in report


def test_root_cause_analysis_limits_rows_written_per_task(
    spark, crowded, configure, tmp_path
):
    causes = run_with_small_tasks(
        refusal_root_causes, spark, crowded, configure, tmp_path / "log"
    )
    assert causes == [("student", 0, "ABSENT", "enrollment", 8)]


def test_primary_and_foreign_keys_are_checked_in_small_tasks(
    spark, crowded, configure, tmp_path
):
    configure({ROWS_PER_TASK_SETTING: 4000, "spark.sql.shuffle.partitions": 2})
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    causes = []
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: causes.extend(collect_sorted(refusal_root_causes(spark, crowded))),
    )
    assert causes == [("student", 0, "ABSENT", "enrollment", 8)]
    assert max(get_metric_per_task(tasks, "Total Records Read")) < 8000


@pytest.mark.parametrize(
    "key, repeats", [("id", 0), ("id % 23999", 1), ("least(id, 9000)", 1)]
)
def test_duplicate_keys_are_detected_without_hot_key_skew(
    spark, configure, tmp_path, key, repeats
):
    configure({ROWS_PER_TASK_SETTING: 4000})
    keys_df = spark.range(24_000).selectExpr(f"{key} AS enrollment_id")
    results = []

    def check_duplicates():
        results.append(
            constraints.has_duplicate_keys(keys_df, EXTRACT_SPECS["enrollment"], 24_000)
        )

    assert (
        max(
            get_metric_per_task(
                collect_task_metrics(spark, tmp_path / "log", check_duplicates),
                "Total Records Read",
            )
        )
        < 5000
    )
    assert results == [bool(repeats)]


@pytest.mark.parametrize("most_ids", [0, merge.MAX_BROADCAST_IDS])
def test_large_table_orphan_check_matches_standard_check(
    spark, messy, as_if_huge, monkeypatch, most_ids
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_IDS", most_ids)
    tables = open_tables(spark, messy)
    args = (tables["enrollment"], EXTRACT_SPECS["enrollment"], tables, "orphan")
    flagged_rows = collect_sorted(constraints.flag_orphans_of_many(*args))
    assert flagged_rows == collect_sorted(constraints.flag_orphans(*args))
    assert {row[-1] for row in flagged_rows} == {True, False}
