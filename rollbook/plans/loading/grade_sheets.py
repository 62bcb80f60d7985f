"""Export enrollment grades as CSV grade sheets and import them as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.rules import is_valid_grade_point
from rollbook.operators.conform import coerce_types, conversion_failed
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.loading.extract import quarantine_table_name
from rollbook.schema import STORED_SPECS, Field, TableSpec
from rollbook.sources.delimited import MALFORMED_COLUMN, read_delimited, write_delimited
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder, Source, open_tables

GRADE_SHEET = TableSpec(
    "grade_sheet",
    (
        Field("enrollment_id", "bigint"),
        Field("enrollment_date", "date"),
        *STORED_SPECS["grade"].fields[1:],
    ),
)


def export_sheets(spark: SparkSession, source: Source, sheets_dir: Folder) -> None:
    """Write one CSV record per enrollment row to a new directory, leaving grades unmodified."""
    tables = open_tables(spark, source)
    grades_df = skew_safe_join(
        tables["enrollment"], tables["grade"], "grade_id", "left"
    )
    write_delimited(grades_df.select(*GRADE_SHEET.columns), sheets_dir)


def import_sheets(store: Store, sheets_dir: Folder) -> DataFrame:
    """Overwrite the ``grade_sheet`` table from CSV files, commit it and return it.

    Values that fail type conversion become null and set ``conversion_failed``. The original text
    of those records is written to the quarantine table.
    """
    raw_df = read_delimited(store.spark, sheets_dir, GRADE_SHEET.columns)
    has_parse_error = conversion_failed(raw_df, GRADE_SHEET) | F.isnotnull(
        MALFORMED_COLUMN
    )
    flagged_df = raw_df.withColumn("conversion_failed", has_parse_error).withColumn(
        "record", F.when(F.col("conversion_failed"), F.struct(*raw_df.columns))
    )
    typed_df = coerce_types(flagged_df.drop(MALFORMED_COLUMN), GRADE_SHEET)
    table_name = GRADE_SHEET.name
    with store.transaction():
        store.replace(
            table_name, typed_df.withColumn("valid_grade_point", is_valid_grade_point())
        )
        quarantine_df = store[table_name].where("conversion_failed").select("record.*")
        store.replace(quarantine_table_name(table_name), quarantine_df)
        store.hide_column(table_name, "record")
    return store[table_name]
