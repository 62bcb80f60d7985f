"""Enrollments partitioned by semester, so each batch rewrites only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.sources.layout import Layout
from rollbook.sources.scratch import materialize_with_metrics, short_lived_scratch
from rollbook.sources.store import Store

ENROLLMENT_BY_SEMESTER_TABLE = "enrollment_by_semester"

_MERGE_KEY = "enrollment_id"
_LAYOUT = Layout("semester", "semester_id")


def upsert_semester_partitions(
    store: Store, enrollment_df: DataFrame, courses_df: DataFrame
) -> list[str]:
    """Upsert rows by their unique enrollment id, commit, and return the partitions written.

    Each row goes to its course's semester partition, or to ``null``. Unchanged rows trigger no
    rewrite. A row that moves to another semester is also removed from its old partition.
    """
    incoming_df = skew_safe_join(
        enrollment_df,
        courses_df.select("course_id", "semester_id"),
        "course_id",
        "left",
    )
    if ENROLLMENT_BY_SEMESTER_TABLE not in store:
        with store.transaction():
            store.replace(ENROLLMENT_BY_SEMESTER_TABLE, incoming_df, _LAYOUT)
        return sorted(store.folders(ENROLLMENT_BY_SEMESTER_TABLE))
    with short_lived_scratch(store.spark):
        incoming_df, id_bounds = materialize_with_metrics(
            incoming_df, low=F.min(_MERGE_KEY), high=F.max(_MERGE_KEY)
        )
        # New ids are mostly high, so this range filter lets the scan skip older semesters' files.
        in_range = F.col(_MERGE_KEY).between(
            F.lit(id_bounds["low"]), F.lit(id_bounds["high"])
        )
        changed_partitions = _find_changed_semesters(
            incoming_df, store[ENROLLMENT_BY_SEMESTER_TABLE].where(in_range)
        )
        if changed_partitions:
            with store.transaction():
                updates_df = incoming_df.where(_LAYOUT.value().isin(changed_partitions))
                retained_df = store.read(
                    ENROLLMENT_BY_SEMESTER_TABLE, changed_partitions
                ).join(updates_df.select(_MERGE_KEY), _MERGE_KEY, "anti")
                store.replace_partitions(
                    ENROLLMENT_BY_SEMESTER_TABLE,
                    retained_df.unionByName(updates_df),
                    changed_partitions,
                )
    return changed_partitions


def summarise_partitions(store: Store) -> DataFrame:
    """Count the total and graded rows in each semester partition."""
    by_semester = store[ENROLLMENT_BY_SEMESTER_TABLE].groupBy("semester_id")
    return by_semester.agg(
        F.count("*").alias("row_count"), F.count("grade_id").alias("graded_rows")
    )


def compare_partition_summaries(old_store: Store, new_store: Store) -> DataFrame:
    """Return the new store's summary with each partition's row count delta and rewritten flag."""
    old_partitions = old_store.folders(ENROLLMENT_BY_SEMESTER_TABLE)
    new_partitions = new_store.folders(ENROLLMENT_BY_SEMESTER_TABLE)
    rewritten_partitions = [
        name
        for name in new_partitions
        if new_partitions[name] != old_partitions.get(name)
    ]
    old_counts_df = summarise_partitions(old_store).selectExpr(
        "semester_id", "row_count AS had"
    )
    summary_df = summarise_partitions(new_store)
    return skew_safe_join(
        summary_df, old_counts_df, "semester_id", "left", match_nulls=True
    ).select(
        *summary_df.columns,
        F.expr("row_count - coalesce(had, 0) AS added_rows"),
        _LAYOUT.value().isin(rewritten_partitions).alias("rewritten"),
    )


def _find_changed_semesters(incoming_df: DataFrame, stored_df: DataFrame) -> list[str]:
    row_struct = F.struct(*stored_df.columns)
    joined_df = incoming_df.select(_MERGE_KEY, row_struct.alias("new")).join(
        stored_df.select(_MERGE_KEY, row_struct.alias("old")), _MERGE_KEY, "left"
    )
    changed_df = joined_df.where("NOT new <=> old").selectExpr(
        "inline(array_compact(array(old, new)))"
    )
    return sorted(
        row[0] for row in changed_df.select(_LAYOUT.value()).distinct().collect()
    )
