"""Root cause analysis of rejected rows, to prioritise fixes before the next rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.constraints import get_parent_keys
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.loading.extract import quarantine_table_name, get_quarantined_rows
from rollbook.plans.loading.rebuild import build_store
from rollbook.schema import EXTRACT_SPECS, TableSpec, group_by_dependency_level
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, Tables, open_tables

_CAUSE_COLUMNS = ["cause_table", "cause_id", "cause"]


def refusal_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Trace rows rejected for a missing parent back to their root causes.

    A root cause is a row that failed validation itself, or an id that is ABSENT from its table.
    There is one result row per cause and affected table. A row with several causes counts under
    each. ``source`` is a rebuilt store, or raw extracts, which are first rebuilt in a dry run.
    """
    tables = open_tables(spark, source)
    if not all(quarantine_table_name(name) in tables for name in EXTRACT_SPECS):
        tables = build_store(spark, tables)
    parent_names = {
        field.parent for spec in EXTRACT_SPECS.values() for field in spec.foreign_keys
    }
    causes_by_table, affected_dfs = {}, []
    for name in (
        name for level in group_by_dependency_level(EXTRACT_SPECS) for name in level
    ):
        spec, rejected_df = EXTRACT_SPECS[name], get_quarantined_rows(tables, name)
        causes_df = rejected_df.where(F.col("status") != spec.orphan_status).selectExpr(
            *spec.key,
            f"'{name}' AS cause_table",
            f"{spec.key[0]} AS cause_id",
            "status AS cause",
        )
        if spec.foreign_keys:
            inherited_df = _get_parent_causes(
                rejected_df, spec, tables, causes_by_table
            )
            inherited_df = (
                materialize(inherited_df) if name in parent_names else inherited_df
            )
            affected_dfs.append(
                inherited_df.selectExpr(*_CAUSE_COLUMNS, f"'{name}' AS table_name")
            )
            causes_df = causes_df.unionByName(inherited_df)
        causes_by_table[name] = causes_df
    by_cause = union_all(affected_dfs).groupBy(*_CAUSE_COLUMNS, "table_name")
    return by_cause.agg(F.count("*").alias("rows_refused"))


def _get_parent_causes(
    rejected_df: DataFrame,
    spec: TableSpec,
    stored_tables: Tables,
    causes_by_table: Tables,
) -> DataFrame:
    """Return each rejected row's key with the root causes of its missing parents."""
    cause_dfs = []
    for field in spec.foreign_keys:
        non_null_df = rejected_df.dropna(subset=field.name)
        orphans_df = skew_safe_join(
            non_null_df, get_parent_keys(field, stored_tables), field.name, "anti"
        )
        parent_causes_df = causes_by_table[field.parent].toDF(
            field.name, *_CAUSE_COLUMNS
        )
        cause_dfs.append(
            skew_safe_join(orphans_df, parent_causes_df, field.name, "left").selectExpr(
                *spec.key,
                f"coalesce(cause_table, '{field.parent}') AS cause_table",
                f"coalesce(cause_id, {field.name}) AS cause_id",
                "coalesce(cause, 'ABSENT') AS cause",
            )
        )
    return union_all(cause_dfs).distinct()
