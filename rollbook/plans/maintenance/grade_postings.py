"""Maintain one current grade row per student and course from batches of grade postings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.schema import STUDENT_COURSE_KEY, STORED_SPECS
from rollbook.session import run_concurrently
from rollbook.sources.layout import Layout
from rollbook.sources.merge import Batch, find_new_rows
from rollbook.sources.scratch import short_lived_scratch
from rollbook.sources.store import Store

CURRENT_GRADE_TABLE = "current_grade"
QUARANTINE_TABLE = "current_grade_quarantine"
_POSTED_TABLE = "current_grade_posted"

_STUDENT_LAYOUT = Layout.by_id_range("student_id")


def merge_postings(store: Store, incoming_df: DataFrame) -> bool:
    """Upsert enrollment rows into ``current_grade`` and commit. Return False if none were new.

    Each student-course pair stores the grade of its highest enrollment id, its earliest date and
    its posting count. Rows are deduplicated by id, so batches may be replayed, overlap or arrive
    out of order. Rows with a null student or course id are quarantined.
    """
    with short_lived_scratch(store.spark):
        incoming_df = incoming_df.select(*STORED_SPECS["enrollment"].columns)
        batch = Batch.written(
            find_new_rows(store, [_POSTED_TABLE], incoming_df, "enrollment_id"),
            _STUDENT_LAYOUT,
        )
        if batch.count or CURRENT_GRADE_TABLE not in store:
            with store.transaction():
                _merge_postings(store, batch)
    return batch.count > 0


def _merge_postings(store: Store, batch: Batch) -> None:
    has_merge_key = F.expr("student_id IS NOT NULL AND course_id IS NOT NULL")
    postings_df = batch.rows.where(has_merge_key).selectExpr(
        *STUDENT_COURSE_KEY,
        "enrollment_id",
        "grade_id",
        "enrollment_date AS first_date",
        "1L AS postings"
    )
    if CURRENT_GRADE_TABLE in store:
        postings_df = postings_df.unionByName(
            batch.read_touched(store, CURRENT_GRADE_TABLE, *STUDENT_COURSE_KEY)
        )
    posted_ids_df = batch.rows.select("enrollment_id", "student_id")
    writes = [
        partial(
            batch.upsert_to,
            store,
            CURRENT_GRADE_TABLE,
            _aggregate_postings(postings_df),
            STUDENT_COURSE_KEY,
        ),
        partial(store.append, QUARANTINE_TABLE, batch.rows.where(~has_merge_key)),
        partial(batch.append_to, store, _POSTED_TABLE, posted_ids_df, _STUDENT_LAYOUT),
    ]
    run_concurrently(store.spark, writes)


def _aggregate_postings(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy(*STUDENT_COURSE_KEY).agg(
        F.max("enrollment_id").alias("enrollment_id"),
        F.max_by("grade_id", "enrollment_id").alias("grade_id"),
        F.min("first_date").alias("first_date"),
        F.sum("postings").alias("postings"),
    )
