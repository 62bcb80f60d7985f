"""Find courses that are frequently taken together and could be offered as a bundle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.itemsets import frequent_itemsets
from rollbook.plans.timetable.exams import get_semester_enrollments
from rollbook.sources.tables import Source, open_tables


def frequent_course_bundles(
    spark: SparkSession, source: Source, min_students: int = 10, min_size: int = 3
) -> DataFrame:
    """List each semester's frequent course itemsets that meet ``min_students`` and ``min_size``."""
    basket_items = get_semester_enrollments(open_tables(spark, source)).selectExpr(
        "semester_id AS zone", "student_id AS basket", "course_id AS item"
    )
    return (
        frequent_itemsets(basket_items, min_students)
        .where(F.size("items") >= min_size)
        .selectExpr(
            "items AS course_ids",
            "zone AS semester_id",
            "size(items) AS bundle_size",
            "support AS students",
        )
    )
