"""Build the validation report: violation counts per table and constraint type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import constraints
from rollbook.schema import TableSpec
from rollbook.session import run_per_table
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
    require_tables,
    get_table_specs,
    create_summary_df,
)

RULE_KINDS = ("not_null", "primary_key", "foreign_key", "length", "type", "check")
REPORT_TABLE = "validation_report"


def validate_dataset(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Validate all schema constraints, then write and return the report.

    The report has one row per table and constraint type, including those with no violations. A row
    that violates several constraints of the same type counts once; duplicate rows count separately.
    """
    tables = open_tables(spark, source)
    specs = get_table_specs(tables)
    require_tables(spark, tables, specs)
    counts_by_table = run_per_table(
        spark, specs, lambda name: _count_violations(tables, specs[name])
    )
    report = create_summary_df(
        spark,
        [
            (name, kind, counts["rows"], counts[kind])
            for name, counts in counts_by_table.items()
            for kind in RULE_KINDS
        ],
        "table_name string, rule string, rows_checked bigint, violations bigint",
    )
    store = open_output_store(spark, output_dir)
    store.replace(REPORT_TABLE, report)
    store.commit()
    return store[REPORT_TABLE]


def _count_violations(tables: Tables, spec: TableSpec) -> dict[str, int]:
    """Count a table's total ``rows`` and its violations per constraint type in one Spark action."""
    df = tables[spec.name]
    rules = constraints.build_row_rules(spec)
    conditions_by_kind = {
        kind: constraints.any_of(rule.broken for rule in rules if rule.kind == kind)
        for kind in {rule.kind for rule in rules}
    }
    flagged = df.withColumns(
        {f"breaks_{kind}": condition for kind, condition in conditions_by_kind.items()}
    )
    row_counts = constraints.flag_orphans(
        flagged, spec, tables, "breaks_foreign_key"
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(f"breaks_{kind}").alias(kind)
            for kind in [*conditions_by_kind, "foreign_key"]
        ),
    )
    duplicate_counts = constraints.find_duplicate_keys(df, spec).selectExpr(
        "sum(row_count) AS primary_key"
    )
    totals = [
        row.asDict() for row in row_counts.unionByName(duplicate_counts, True).collect()
    ]
    return {
        name: sum(total.get(name) or 0 for total in totals)
        for name in ("rows", *RULE_KINDS)
    }
