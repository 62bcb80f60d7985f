"""Validated, atomic inserts into a stored table.

Columns are matched by name. Missing columns get their defaults, values are cast to the declared
types, and derived columns are added.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.crypto import Cipher
from rollbook.operators import conform, constraints
from rollbook.operators.ordered import assign_ids
from rollbook.operators.skew import flag_matches
from rollbook.plans.loading.passwords import encrypt_columns
from rollbook.schema import STORED_SPECS, TableSpec
from rollbook.sources.merge import Batch
from rollbook.sources.scratch import materialize, materialize_counted
from rollbook.sources.store import Store
from rollbook.sources.tables import SchemaError, create_summary_df


class InsertRejectedError(ValueError):
    """Raised when an insert has invalid rows. ``faults`` maps each violation to its row count."""

    def __init__(self, table: str, faults: Mapping[str, int]) -> None:
        super().__init__(f"Nothing was inserted into {table}. Bad rows: {dict(faults)}")
        self.faults = dict(faults)


def create_tables(store: Store) -> None:
    """Create and commit an empty table for each of the twelve tables not yet in the store."""
    with store.transaction():
        for table_name, spec in STORED_SPECS.items():
            if table_name not in store:
                empty_df = create_summary_df(store.spark, [], spec.ddl)
                store.create(
                    table_name, conform.add_derived_columns(empty_df, spec).schema
                )


def insert_rows(
    store: Store,
    spec: TableSpec,
    df: DataFrame,
    today: date,
    order_by: Sequence[str] = (),
) -> None:
    """Append and commit the rows, or raise ``InsertRejectedError`` if any violates a constraint.

    If the key column is omitted, sequential ids are assigned after the highest stored key, ordered
    by ``order_by`` and then by the remaining columns.
    """
    unknown_columns = set(df.columns) - {*spec.columns, *order_by}
    if unknown_columns:
        raise SchemaError(
            f"Table {spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    validated_df = _validate_rows(store, spec, df, today)
    with store.transaction():
        validated_df, invalid_count = materialize_counted(
            validated_df, F.isnotnull("fault")
        )
        if invalid_count:
            violation_counts = (
                validated_df.dropna(subset="fault")
                .groupBy("fault")
                .count()
                .orderBy("fault")
            )
            raise InsertRejectedError(spec.name, dict(violation_counts.collect()))
        if _needs_ids(spec, df):
            sort_columns = [*order_by, *df.drop(*order_by).columns]
            validated_df = _assign_new_ids(store, spec, validated_df, sort_columns)
        _append_rows(store, spec, validated_df)


def insert_groups(
    store: Store,
    spec: TableSpec,
    df: DataFrame,
    today: date,
    group_by: str,
    row_id: str,
) -> DataFrame:
    """Insert each ``group_by`` group atomically in one batch and return a per-row status report.

    Input rows must omit the table's key and have a unique ``row_id``. Accepted rows are assigned
    ids ordered by group and then by ``row_id``. ``status`` is INSERTED, BAD_ROW with its ``fault``,
    or INSERT_REFUSED for a valid row whose group contains an invalid one. The report is committed
    with the new rows as ``<table>_insert_report``.
    """
    if not _needs_ids(spec, df):
        raise SchemaError(f"Rows for {spec.name} must leave out its single key column")
    report_table = f"{spec.name}_insert_report"
    report_columns = [row_id, group_by, "fault", *spec.key]
    with store.transaction():
        validated_df = materialize(_validate_rows(store, spec, df, today))
        invalid_df = validated_df.dropna(subset="fault")
        validated_df = flag_matches(
            validated_df, invalid_df, [group_by], "_refused", match_nulls=True
        )
        accepted_df = _assign_new_ids(
            store, spec, validated_df.where("NOT _refused"), [group_by, row_id]
        )
        _append_rows(store, spec, accepted_df)
        rejected_df = validated_df.where("_refused").selectExpr(
            *report_columns, "IF(fault IS NULL, 'INSERT_REFUSED', 'BAD_ROW') AS status"
        )
        inserted_df = accepted_df.selectExpr(*report_columns, "'INSERTED' AS status")
        store.replace(report_table, inserted_df.unionByName(rejected_df))
    return store[report_table]


def insert_people(
    store: Store, table_name: str, df: DataFrame, key: bytes, row_id: str = "source_id"
) -> DataFrame:
    """Insert students or instructors atomically and return a per-row status report.

    Input rows must have ``password_text`` and a ``row_id`` column, which is used to deduplicate
    them and to order the new ids. Passwords are encrypted before any shuffle or write. See
    ``insert_groups`` for the report format.
    """
    encrypted_df = encrypt_columns(
        df, {"password_text": "password"}, Cipher(store.spark, key)
    )
    deduped_df = encrypted_df.dropDuplicates([row_id]).withColumn("insert_no", F.lit(1))
    report_df = insert_groups(
        store, STORED_SPECS[table_name], deduped_df, date.today(), "insert_no", row_id
    )
    return report_df.drop("insert_no")


def _validate_rows(
    store: Store, spec: TableSpec, df: DataFrame, today: date
) -> DataFrame:
    """Apply defaults, cast types and add each row's first violation as ``fault`` (null if valid)."""
    needs_ids = _needs_ids(spec, df)
    rules = constraints.build_row_rules(spec)
    if needs_ids:
        rules = [rule for rule in rules if rule.field.name not in spec.key]
    df = conform.apply_defaults(df, spec, today)
    typed_df = conform.coerce_types(
        df.withColumn("_unfit", conform.conversion_failed(df, spec)), spec
    )
    batch = Batch.scanned(typed_df)
    flagged_df = constraints.flag_orphans(typed_df, spec, store, "_orphan", batch)
    violations = [
        F.when(F.col("_unfit"), "BAD_TYPE"),
        constraints.first_violation(rules),
        F.when(F.col("_orphan"), spec.orphan_status),
    ]
    if not needs_ids:
        conflict_keys = constraints.find_duplicate_keys(typed_df, spec).select(
            *spec.key
        )
        if spec.name in store:
            conflict_keys = conflict_keys.unionByName(
                batch.narrow(store[spec.name], spec.key[0]).select(*spec.key)
            )
        flagged_df = flag_matches(flagged_df, conflict_keys, spec.key, "_taken")
        violations.append(F.when(F.col("_taken"), constraints.DUPLICATE_KEY))
    return flagged_df.select(*df.columns, F.coalesce(*violations).alias("fault"))


def _needs_ids(spec: TableSpec, df: DataFrame) -> bool:
    return spec.key_size == 1 and spec.key[0] not in df.columns


def _assign_new_ids(
    store: Store, spec: TableSpec, df: DataFrame, order_by: list[str]
) -> DataFrame:
    return assign_ids(df, spec.key[0], order_by, store.next_id(spec.name, spec.key[0]))


def _append_rows(store: Store, spec: TableSpec, df: DataFrame) -> None:
    store.append(spec.name, conform.add_derived_columns(df.select(*spec.columns), spec))
