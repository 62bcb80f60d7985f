"""Scalar business rules, as column expressions and as SQL functions with the same names."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rollbook import policy
from rollbook.functions import ColumnOrName, as_column

# Grade points are stored with two decimal places, rounded half away from zero. Comparing against
# these exclusive bounds is equivalent to casting first, and cannot overflow.
_GRADE_POINT_LOWER_BOUND = policy.MIN_GRADE_POINT - 0.005
_GRADE_POINT_UPPER_BOUND = policy.MAX_GRADE_POINT + 0.005

_SQL_FUNCTIONS = (
    """full_name(first_name STRING, last_name STRING) RETURNS STRING
       RETURN concat(first_name, ' ', last_name)""",
    f"""course_level(credits DOUBLE) RETURNS STRING
        RETURN CASE WHEN credits >= {policy.ADVANCED_CREDITS} THEN 'Advanced'
                    WHEN credits = {policy.INTERMEDIATE_CREDITS} THEN 'Intermediate'
                    ELSE 'Basic' END""",
    f"""is_valid_capacity(seats DOUBLE) RETURNS BOOLEAN
        RETURN (seats >= {policy.MIN_CAPACITY} AND seats <= {policy.MAX_CAPACITY}) IS TRUE""",
    f"""is_valid_grade_point(point DOUBLE) RETURNS BOOLEAN
        RETURN (point > {_GRADE_POINT_LOWER_BOUND} AND point < {_GRADE_POINT_UPPER_BOUND}) IS TRUE""",
)


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate first and last name with a space, without trimming; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def course_level(credits: ColumnOrName = "credits") -> Column:
    """Derive the course level from its credits. Null credits map to ``Basic``."""
    credits = as_column(credits)
    return (
        F.when(credits >= policy.ADVANCED_CREDITS, "Advanced")
        .when(credits == policy.INTERMEDIATE_CREDITS, "Intermediate")
        .otherwise("Basic")
    )


def is_valid_capacity(capacity: ColumnOrName = "capacity") -> Column:
    """Return whether the course capacity is within the allowed range; false for null input."""
    in_range = as_column(capacity).between(policy.MIN_CAPACITY, policy.MAX_CAPACITY)
    return F.coalesce(in_range, F.lit(False))


def is_valid_grade_point(point: ColumnOrName = "grade_point") -> Column:
    """Return whether a grade point, rounded to two decimals, is in range; false for null input."""
    point = as_column(point).try_cast("double")
    return F.coalesce(
        (point > _GRADE_POINT_LOWER_BOUND) & (point < _GRADE_POINT_UPPER_BOUND),
        F.lit(False),
    )


def registration_status(
    as_of: datetime,
    end_date: ColumnOrName = "end_date",
    enrolled_count: ColumnOrName = "enrolled_count",
    capacity: ColumnOrName = "capacity",
) -> Column:
    """Return ``Closed``, ``Full`` or ``Open``. A course with a null capacity is never full."""
    return (
        F.when(is_registration_closed(as_of, end_date), "Closed")
        .when(as_column(enrolled_count) >= as_column(capacity), "Full")
        .otherwise("Open")
    )


def is_registration_closed(
    as_of: datetime, end_date: ColumnOrName = "end_date"
) -> Column:
    """Return whether registration is closed: ``as_of`` is after 00:00 on the semester end date."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return as_column(end_date).cast("timestamp_ntz") < as_of_ts


def register_sql_functions(spark: SparkSession) -> None:
    """Register full_name, course_level, is_valid_capacity and is_valid_grade_point as SQL UDFs."""
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
