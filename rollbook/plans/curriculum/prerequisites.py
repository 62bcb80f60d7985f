"""Prerequisite graph jobs: transitive closure, depth, cycles, connected components and PageRank.

None of these jobs limits the length of a prerequisite chain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.components import connected_components, cyclic_components
from rollbook.operators.pagerank import pagerank
from rollbook.operators.paths import longest_chains, transitive_closure
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, Tables, open_tables


def get_direct_prerequisites(tables: Tables) -> DataFrame:
    """Return distinct course-prerequisite pairs, excluding self-loops."""
    edges = tables["course_prerequisite"].select("course_id", "prerequisite_course_id")
    return edges.where("course_id <> prerequisite_course_id").distinct()


def prerequisite_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's direct and transitive prerequisites with their shortest-path distance.

    A course is listed as its own prerequisite only if it is on a cycle.
    """
    paths = transitive_closure(_get_prerequisite_edges(open_tables(spark, source)))
    return paths.selectExpr("src AS course_id", "dst AS required_course_id", "distance")


def prerequisite_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's maximum prerequisite depth, or flag it as blocked by a cycle."""
    tables = open_tables(spark, source)
    depths = longest_chains(_get_prerequisite_edges(tables)).selectExpr(
        "node AS course_id", "depth IS NULL AS blocked", "depth"
    )
    return (
        tables["course"]
        .join(depths, "course_id", "left")
        .selectExpr(
            "course_id",
            "coalesce(blocked, false) AS blocked",
            "IF(blocked IS NULL, 0, depth) AS depth",
        )
    )


def prerequisite_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the courses on prerequisite cycles, grouped by strongly connected component."""
    edges = _get_prerequisite_edges(open_tables(spark, source))
    members = cyclic_components(edges).selectExpr(
        "node AS course_id", "component AS group_id"
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    self_loops = edges.where("src = dst").selectExpr("src AS course_id")
    return flag_matches(
        skew_safe_join(members, sizes, "group_id"),
        self_loops,
        ["course_id"],
        "requires_itself",
    )


def curriculum_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group known courses into the weakly connected components of the prerequisite graph."""
    tables = open_tables(spark, source)
    components = connected_components(
        _get_known_course_edges(tables)
    ).withColumnRenamed("node", "course_id")
    courses = (
        tables["course"]
        .join(components, "course_id", "left")
        .selectExpr(
            "course_id", "coalesce(component, course_id) AS cluster_id", "department_id"
        )
    )
    clusters = courses.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("department_id").alias("cluster_departments"),
    )
    return skew_safe_join(courses.drop("department_id"), clusters, "cluster_id")


def gateway_course_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each course's importance using PageRank over course-to-prerequisite edges."""
    tables = open_tables(spark, source)
    edges = _get_known_course_edges(tables)
    scores = pagerank(
        tables["course"].selectExpr("course_id AS node"), edges, iterations, damping
    )
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS course_id", "coalesce(count, 0) AS direct_dependents", "score"
    )


def _get_prerequisite_edges(tables: Tables) -> DataFrame:
    edges = tables["course_prerequisite"]
    return edges.selectExpr("course_id AS src", "prerequisite_course_id AS dst")


def _get_known_course_edges(tables: Tables) -> DataFrame:
    edges = _get_prerequisite_edges(tables).where("src <> dst").distinct()
    for endpoint in edges.columns:
        edges = skew_safe_join(
            edges,
            tables["course"].selectExpr(f"course_id AS {endpoint}"),
            endpoint,
            "semi",
        )
    return materialize(edges)
