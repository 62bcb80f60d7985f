"""Build registration receipts that report request outcomes from the stored decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.plans.registration.allocation import known_students, outcome_message
from rollbook.plans.registration.ledger import BASE_TABLES, DECISIONS_TABLE, apply_batch
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_working_store,
)


def registration_receipts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    batch_id: str = "initial",
) -> DataFrame:
    """Commit the source's requests idempotently and return a receipt per student and course."""
    tables = open_tables(spark, source)
    store = open_working_store(spark, tables, output_dir, BASE_TABLES)
    apply_batch(store, tables[REQUEST_SPEC.name], batch_id)
    return receipts(store)


def get_stored_decisions(tables: Tables) -> DataFrame:
    """Return all decisions committed by batch or streaming runs, with a ``message`` column."""
    return tables[DECISIONS_TABLE].withColumn("message", outcome_message())


def receipts(tables: Tables) -> DataFrame:
    """Aggregate decisions by known student and course id, including null course ids.

    Each receipt has the first request's id and message, the last message, and the request count.
    """
    sort_key = F.struct("requested_at", "request_id", "outcome")
    by_student_course = tables[DECISIONS_TABLE].groupBy(*STUDENT_COURSE_KEY)
    summary = by_student_course.agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("n"),
    )
    return skew_safe_join(summary, known_students(tables), "student_id").select(
        "first.request_id",
        *STUDENT_COURSE_KEY,
        outcome_message("first.outcome").alias("message"),
        outcome_message("last.outcome").alias("last_message"),
        F.col("n").alias("requests"),
    )
