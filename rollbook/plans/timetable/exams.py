"""Find courses that share students and assign conflict-free exam slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.coloring import greedy_coloring
from rollbook.operators.ordered import first_row_per_group, add_row_number
from rollbook.operators.pairs import large_groups, occurring_together
from rollbook.operators.skew import (
    GROUP_ROWS_COLUMN,
    flag_matches,
    skew_safe_join,
    split_hot_groups,
)
from rollbook.plans.capacity.seats import course_demand
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, Tables, open_tables

# Grouping key for a student's courses in one semester.
STUDENT_SEMESTER_KEY = ["student_id", "semester_id"]


def get_semester_enrollments(tables: Tables) -> DataFrame:
    """Return each enrollment's student, course and semester ids, dropping rows with nulls."""
    enrollments = skew_safe_join(tables["enrollment"], tables["course"], "course_id")
    return enrollments.select(*STUDENT_COURSE_KEY, "semester_id").dropna()


def find_heavy_course_loads(tables: Tables) -> DataFrame | None:
    """Return the student-semester keys with hundreds of courses, or None if there are none."""
    candidates = large_groups(tables["enrollment"], ["student_id"])
    if candidates is None:
        return None
    enrollments = skew_safe_join(
        get_semester_enrollments(tables), candidates, "student_id", "semi"
    )
    return large_groups(enrollments.distinct(), STUDENT_SEMESTER_KEY)


def shared_students(enrollments: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Count shared students for each pair of same-semester courses that has at least one.

    Pairs are generated from each student's small course set, so the cost of a large course is
    linear in its row count, and every generated pair contributes to the result.
    """
    return (
        occurring_together(enrollments, STUDENT_SEMESTER_KEY, "course_id", hot_keys)
        .groupBy("course_id_a", "course_id_b", "semester_id")
        .agg(F.count("*").alias("shared_students"))
    )


def course_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List course pairs that share students, with the Jaccard similarity of their rosters."""
    tables = open_tables(spark, source)
    pairs = shared_students(
        get_semester_enrollments(tables), find_heavy_course_loads(tables)
    )
    roster_sizes = course_demand(tables, "enrollment")
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            roster_sizes.toDF(f"course_id_{side}", f"size_{side}"),
            f"course_id_{side}",
        )
    jaccard = F.expr("shared_students / (size_a + size_b - shared_students)")
    return pairs.withColumn("jaccard", jaccard).drop("size_a", "size_b")


def exam_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each course the lowest conflict-free exam slot in its semester.

    The largest student course load in each semester forms a clique, so its courses are precolored
    sequentially without generating their pairs. The remaining courses are assigned by greedy graph
    coloring, with priority given to those with more conflicts.
    """
    tables = open_tables(spark, source)
    enrollments = materialize(get_semester_enrollments(tables).distinct())
    course_loads = enrollments.groupBy(*STUDENT_SEMESTER_KEY).agg(
        F.count("*").alias(GROUP_ROWS_COLUMN)
    )
    max_loads = first_row_per_group(
        course_loads, ["semester_id"], [F.desc(GROUP_ROWS_COLUMN), "student_id"]
    )
    enrollments, clique_courses = split_hot_groups(
        enrollments, STUDENT_SEMESTER_KEY, materialize(max_loads)
    )
    ranked = add_row_number(
        materialize(clique_courses), ["semester_id"], ["course_id"], "n"
    )
    precolored = materialize(
        ranked.selectExpr(
            "course_id AS node", "int(n) AS color", f"{GROUP_ROWS_COLUMN} - 1 AS mates"
        )
    )

    hot_keys = large_groups(enrollments, STUDENT_SEMESTER_KEY)
    edges = shared_students(enrollments, hot_keys).selectExpr(
        "course_id_a AS src", "course_id_b AS dst"
    )
    for endpoint in ("src", "dst"):
        edges = flag_matches(
            edges,
            precolored.withColumnRenamed("node", endpoint),
            [endpoint],
            f"{endpoint}_done",
        )
    conflicts = materialize(
        edges.where("NOT (src_done AND dst_done)").select("src", "dst")
    )
    degrees = (
        conflicts.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    courses = materialize(
        tables["course"]
        .selectExpr("course_id AS node", "semester_id")
        .dropna()
        .join(degrees, "node", "left")
        .join(precolored, "node", "left")
        .withColumn("degree", F.expr("coalesce(count, 0) + coalesce(mates, 0)"))
    )
    slots = greedy_coloring(courses, conflicts).toDF("node", "exam_slot")
    return courses.join(slots, "node").selectExpr(
        "node AS course_id", "semester_id", "degree AS conflicts", "exam_slot"
    )
