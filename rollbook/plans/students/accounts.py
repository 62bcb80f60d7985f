"""Detect and merge duplicate student accounts.

Strings are lowercased and trimmed before comparison. Nulls and empty strings never match.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.rules import full_name
from rollbook.functions.text import normalize_text
from rollbook.operators.components import connected_components
from rollbook.operators.pairs import large_groups, many_to_many
from rollbook.operators.similarity import find_one_edit_pairs
from rollbook.operators.skew import skew_safe_join
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
)

ACCOUNT_MAP_TABLE = "student_account_map"


def near_duplicate_students(spark: SparkSession, source: Source) -> DataFrame:
    """List pairs of students in the same major whose names are within edit distance 1.

    Matching runs on distinct names, which are then joined back to students, so a common name is
    processed only once.
    """
    students = _normalize_students(open_tables(spark, source)).select(
        "student_id", "email", "major_id", full_name().alias("text")
    )
    name_key = ["major_id", "text"]
    name_ids = students.groupBy(*name_key).agg(F.min("student_id").alias("text_id"))
    students = materialize(skew_safe_join(students, name_ids, name_key))
    distinct_names = students.where("student_id = text_id").select("text_id", *name_key)

    exact_matches = students.where("student_id <> text_id").selectExpr(
        "text_id AS text_id_a", "text_id AS text_id_b"
    )
    matches = find_one_edit_pairs(distinct_names, ["major_id"]).unionByName(
        exact_matches.distinct()
    )
    left = students.selectExpr(
        "text_id AS text_id_a", "student_id AS one", "email AS one_email"
    )
    right = students.selectExpr("text_id AS text_id_b", "student_id AS other", "email")
    common_names = large_groups(right, ["text_id_b"])
    pairs = many_to_many(
        right, skew_safe_join(left, matches, "text_id_a"), ["text_id_b"], common_names
    )
    return pairs.where("text_id_a <> text_id_b OR one < other").selectExpr(
        "least(one, other) AS student_id_a",
        "greatest(one, other) AS student_id_b",
        "IF(text_id_a = text_id_b, 0, 1) AS name_distance",
        "coalesce(one_email = email, false) AS same_email",
    )


def merge_student_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    max_sharing: int = 5,
) -> DataFrame:
    """Merge linked accounts into their lowest id and return each account's surviving id and totals.

    Accounts are linked by the same name and major, or by an email shared by at most
    ``max_sharing`` accounts; more common emails are treated as placeholders. The id mapping and
    the enrollments, remapped to the surviving ids, are committed together.
    """
    tables = open_tables(spark, source)
    store = open_output_store(spark, output_dir)
    students = materialize(_normalize_students(tables))
    email_edges = _links(students, ["email"]).where(F.col("sharing") <= max_sharing)
    name_edges = _links(students, ["first_name", "last_name", "major_id"])
    components = connected_components(
        materialize(email_edges.unionByName(name_edges).drop("sharing"))
    )
    remapped_ids = materialize(
        components.where("node <> component").toDF("student_id", "moved_to")
    )

    surviving_id = F.coalesce("moved_to", "student_id")
    id_map = students.join(remapped_ids, "student_id", "left").select(
        "student_id", surviving_id.alias("surviving_id")
    )
    joined = skew_safe_join(tables["enrollment"], remapped_ids, "student_id", "left")
    enrollments = joined.withColumn("student_id", surviving_id).drop("moved_to")
    run_concurrently(
        spark,
        [
            partial(store.replace, ACCOUNT_MAP_TABLE, id_map),
            partial(store.replace, "enrollment", enrollments),
        ],
    )
    store.commit()

    account_counts = (
        store[ACCOUNT_MAP_TABLE]
        .groupBy("surviving_id")
        .agg(F.count("*").alias("accounts"))
    )
    by_student = store["enrollment"].groupBy(F.col("student_id").alias("surviving_id"))
    totals = account_counts.join(
        by_student.agg(F.count("*").alias("enrollment_rows")), "surviving_id", "left"
    )
    return skew_safe_join(
        store[ACCOUNT_MAP_TABLE], totals.fillna({"enrollment_rows": 0}), "surviving_id"
    )


def _normalize_students(tables: Tables) -> DataFrame:
    normalized_cols = (
        normalize_text(col_name).alias(col_name)
        for col_name in ("first_name", "last_name", "email")
    )
    return (
        tables["student"].select("student_id", "major_id", *normalized_cols).distinct()
    )


def _links(students: DataFrame, key_cols: list[str]) -> DataFrame:
    """Link accounts that share a key to their lowest id, using one edge each, not all pairs."""
    duplicate_keys = (
        students.groupBy(*key_cols)
        .agg(F.min("student_id").alias("dst"), F.count("*").alias("sharing"))
        .where("sharing > 1")
    )
    return skew_safe_join(students, duplicate_keys, key_cols).selectExpr(
        "student_id AS src", "dst", "sharing"
    )
