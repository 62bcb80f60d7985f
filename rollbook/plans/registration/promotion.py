"""Promote waitlisted students to available seats."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.rules import is_registration_closed
from rollbook.operators.ordered import (
    assign_ids,
    first_row_per_group,
    nulls_last,
    top_n_by_capacity,
)
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.registration.allocation import get_max_capacity
from rollbook.plans.registration.ledger import BASE_TABLES
from rollbook.plans.reports.listings import course_seats
from rollbook.policy import REPORT_TIME, WAITLIST_ORDER
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.tables import Folder, Source, Tables, open_working_store


def promote_waitlist(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Fill available seats in open courses in waitlist order and return the promotions.

    The new enrollment rows and the updated waitlist are committed together. The job is idempotent:
    a rerun promotes no further students.
    """
    store = open_working_store(spark, source, output_dir, [*BASE_TABLES, "semester"])
    first_id = store.next_id("enrollment", "enrollment_id")
    candidates = _select_promotion_candidates(spark, store, as_of)
    promoted = assign_ids(
        candidates, "enrollment_id", ["course_id", "place"], first_id
    ).select(
        "waitlist_id",
        *STUDENT_COURSE_KEY,
        F.lit(as_of.date()).alias("enrollment_date"),
        "enrollment_id"
    )
    if not promoted.isEmpty():
        remaining_waitlist = skew_safe_join(
            store["waitlist"],
            promoted.select(*STUDENT_COURSE_KEY),
            STUDENT_COURSE_KEY,
            "anti",
        )
        run_concurrently(
            spark,
            [
                partial(
                    store.append,
                    "enrollment",
                    promoted.withColumn("grade_id", F.lit(None)),
                ),
                partial(
                    store.replace,
                    "waitlist",
                    remaining_waitlist,
                    store.layout("waitlist"),
                ),
            ],
        )
        store.commit()
    return promoted


def _select_promotion_candidates(
    spark: SparkSession, tables: Tables, as_of: datetime
) -> DataFrame:
    courses = skew_safe_join(
        course_seats(spark, tables), tables["semester"], "semester_id"
    )
    open_courses = courses.where(~is_registration_closed(as_of)).where(
        "remaining_seats > 0"
    )
    waitlist = skew_safe_join(
        tables["waitlist"],
        open_courses.select("course_id", "remaining_seats"),
        "course_id",
    )
    waitlist = skew_safe_join(
        waitlist, tables["student"].select("student_id").distinct(), "student_id"
    )
    waitlist = skew_safe_join(
        waitlist,
        tables["enrollment"].select(*STUDENT_COURSE_KEY).distinct(),
        STUDENT_COURSE_KEY,
        "anti",
    )
    order_by = nulls_last(*WAITLIST_ORDER)
    candidates = first_row_per_group(waitlist, STUDENT_COURSE_KEY, order_by)
    remaining_seats = F.col("remaining_seats")
    max_capacity = get_max_capacity(tables)
    top_candidates = top_n_by_capacity(
        candidates, ["course_id"], order_by, remaining_seats, max_capacity
    )
    return top_candidates.select("waitlist_id", *STUDENT_COURSE_KEY, "place")
