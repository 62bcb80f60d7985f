"""Roster lookups by key. Predicate pushdown lets the Parquet scan skip files without the key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.plans.reports.listings import get_full_names
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.tables import Source, Tables, open_tables


def filter_by_key(rows: DataFrame, **key: object) -> DataFrame:
    """Filter to rows that match all the given column values. None matches no rows."""
    for col_name, value in key.items():
        rows = rows.where(F.col(col_name) == F.lit(value))
    return rows


def course_roster_lookup(
    spark: SparkSession, source: Source, course_id: int | None = None
) -> DataFrame:
    """List a course's enrolled and waitlisted students. Defaults to the most enrolled course."""
    tables = open_tables(spark, source)
    key = (
        _find_most_enrolled_key(tables, ["course_id"])
        if course_id is None
        else {"course_id": course_id}
    )
    roster = filter_by_key(_get_roster_entries(tables), **key)
    return skew_safe_join(
        roster, get_full_names(tables, "student"), "student_id", "left"
    ).select(
        "list_name", "row_id", "course_id", "student_id", "student_name", "entry_date"
    )


def student_course_history(
    spark: SparkSession, source: Source, pair: tuple[int, int] | None = None
) -> DataFrame:
    """List roster entries for a ``(student_id, course_id)``. Defaults to the most enrolled pair."""
    tables = open_tables(spark, source)
    key = (
        _find_most_enrolled_key(tables, STUDENT_COURSE_KEY)
        if pair is None
        else dict(zip(STUDENT_COURSE_KEY, pair))
    )
    return filter_by_key(_get_roster_entries(tables), **key)


def _get_roster_entries(tables: Tables) -> DataFrame:
    enrolled, waitlisted = (
        tables[table_name].selectExpr(
            f"'{table_name}' AS list_name",
            f"{table_name}_id AS row_id",
            *STUDENT_COURSE_KEY,
            f"{date_col} AS entry_date",
        )
        for table_name, date_col in [
            ("enrollment", "enrollment_date"),
            ("waitlist", "request_date"),
        ]
    )
    return enrolled.unionByName(waitlisted)


def _find_most_enrolled_key(
    tables: Tables, key_cols: list[str]
) -> dict[str, int | None]:
    counts = tables["enrollment"].dropna(subset=key_cols).groupBy(*key_cols).count()
    top_row = counts.orderBy(F.desc("count"), *key_cols).first()
    return {col_name: top_row[col_name] if top_row else None for col_name in key_cols}
