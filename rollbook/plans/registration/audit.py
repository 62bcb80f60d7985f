"""Consistency checks between stored registration decisions and the stored tables.

Registration maintains these invariants on its own. Run the audit after any external change to a
store, such as a restore from backup, a manual insert or a capacity update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.plans.registration.allocation import (
    DEFAULT_POLICY,
    AllocationPolicy,
    get_existing_pairs,
)
from rollbook.plans.registration.ledger import (
    OUTCOME_BY_TABLE,
    DECISIONS_TABLE,
    apply_batch,
    get_required_tables,
)
from rollbook.plans.reports.listings import course_seats, count_rows_per_course
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC, id_column
from rollbook.sources.tables import (
    Source,
    Tables,
    open_tables,
    require_tables,
    open_working_store,
)


def registration_audit(
    spark: SparkSession, source: Source, terms: AllocationPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the cases checked and the violations found for each registration invariant.

    ``source`` is a store with decisions, or extracts whose requests are first applied in a dry run.

    - ``decided_once``: each request has exactly one decision.
    - ``granted_once``: each student-course pair was accepted at most once.
    - ``seat_stored``: each granted seat is in the enrollment table with its assigned id.
    - ``place_stored``: each waitlisted student is still on the waitlist or has since enrolled.
    - ``within_capacity``: the last seat granted in a course was within its capacity.
    - ``within_limit``: the last waitlist slot granted in a course was within the waitlist limit.
    - ``full_when_refused``: a course that denied a seat for lack of capacity has none remaining.
    """
    tables = open_tables(spark, source)
    if DECISIONS_TABLE not in tables:
        require_tables(spark, tables, [REQUEST_SPEC.name])
        requests = tables[REQUEST_SPEC.name]
        tables = open_working_store(spark, tables, None, get_required_tables(terms))
        apply_batch(tables, requests, "trial", terms)
    decisions = tables[DECISIONS_TABLE]
    existing_pairs = get_existing_pairs(tables)
    seat_grants, waitlist_grants = (
        _get_granted_rows(tables, table) for table in OUTCOME_BY_TABLE
    )
    last_seat_positions = _get_last_grant_positions(tables, "enrollment").join(
        tables["course"], "course_id", "left"
    )
    oversubscribed_courses = decisions.where(
        "outcome IN ('WAITLISTED', 'REJECTED_FULL')"
    ).select("course_id")
    oversubscribed_courses = oversubscribed_courses.distinct().join(
        course_seats(spark, tables), "course_id", "left"
    )
    invariants = {
        "decided_once": (decisions.groupBy("request_id").count(), "count = 1"),
        "granted_once": (
            decisions.dropna(subset="new_row_id").groupBy(*STUDENT_COURSE_KEY).count(),
            "count = 1",
        ),
        "seat_stored": (
            flag_matches(
                seat_grants, tables["enrollment"], seat_grants.columns, "found"
            ),
            "found",
        ),
        "place_stored": (
            flag_matches(waitlist_grants, existing_pairs, STUDENT_COURSE_KEY, "found"),
            "found",
        ),
        "within_capacity": (last_seat_positions, "turn <= capacity"),
        "within_limit": (
            _get_last_grant_positions(tables, "waitlist"),
            f"turn <= {terms.waitlist_limit}",
        ),
        "full_when_refused": (oversubscribed_courses, "remaining_seats <= 0"),
    }
    return union_all(
        cases.selectExpr(
            f"'{name}' AS law",
            "count(*) AS cases",
            f"count_if(({condition}) IS NOT TRUE) AS violations",
        )
        for name, (cases, condition) in invariants.items()
    )


def _get_granted_rows(tables: Tables, table: str) -> DataFrame:
    """Return the id and student-course key of each row that registration added to a table."""
    accepted = tables[DECISIONS_TABLE].where(f"outcome = '{OUTCOME_BY_TABLE[table]}'")
    return accepted.selectExpr(f"new_row_id AS {id_column(table)}", *STUDENT_COURSE_KEY)


def _get_last_grant_positions(tables: Tables, table: str) -> DataFrame:
    """Count each course's rows up to and including the last added by registration, as ``turn``."""
    id_col = id_column(table)
    last_grant_ids = (
        _get_granted_rows(tables, table)
        .groupBy("course_id")
        .agg(F.max(id_col).alias("last_id"))
    )
    rows_through_last_grant = skew_safe_join(
        tables[table], last_grant_ids, "course_id"
    ).where(f"{id_col} <= last_id")
    return count_rows_per_course(rows_through_last_grant, "turn")
