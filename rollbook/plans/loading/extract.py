"""Load a raw extract, writing valid rows to a typed table and quarantining the rest.

The quarantine table for ``t`` is ``t_quarantine``. It holds each rejected row's ``status`` and a
``record`` struct with the original values, excluding any password.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.functions.crypto import Cipher
from rollbook.operators import constraints
from rollbook.operators.conform import add_derived_columns, coerce_types
from rollbook.operators.ordered import assign_ids, first_row_per_group, next_id
from rollbook.operators.portions import repartition_by_row_count, rows_per_task
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.plans.loading.passwords import encrypt_columns
from rollbook.schema import EXTRACT_SPECS, PERSON_TABLES, STORED_SPECS, TableSpec
from rollbook.sources.scratch import materialize_counted
from rollbook.sources.store import Store
from rollbook.sources.tables import Tables

log = logging.getLogger(__name__)

LOADED = "LOADED"


class LoadCounts(NamedTuple):
    """Row counts for a load. Rows that were not dropped as duplicates or rejected were stored."""

    rows_read: int
    copies_dropped: int
    rows_refused: int


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows."""
    return f"{table_name}_quarantine"


def get_quarantined_rows(tables: Tables, table_name: str) -> DataFrame:
    """Return a table's quarantined rows with their ``status``."""
    return tables[quarantine_table_name(table_name)].select("status", "record.*")


def validate_extract(
    table_name: str, raw_df: DataFrame, cipher: Cipher | None = None
) -> DataFrame:
    """Validate and deduplicate an extract without reading other tables.

    Returns each distinct row with its occurrence count in ``copies``, its password encrypted, and
    its first constraint violation, or null, in ``status``. Person tables require a ``cipher``.
    """
    spec = EXTRACT_SPECS[table_name]
    status = constraints.first_violation(constraints.build_row_rules(spec))
    df = raw_df.select(*spec.columns, status.alias("status"))
    if table_name in PERSON_TABLES:
        if cipher is None:
            raise ValueError(f"Loading {table_name} needs a key for its passwords")
        df = df.withColumn("_fingerprint", cipher.fingerprint("password_text"))
        df = encrypt_columns(df, {"password_text": "password"}, cipher)
    return _deduplicate_rows(df, spec)


def store_extract(
    store: Store, table_name: str, validated_df: DataFrame, parent_tables: Tables
) -> LoadCounts:
    """Overwrite a table and its quarantine table from a validated extract, without committing.

    Foreign keys are checked against ``parent_tables``.
    """
    spec = EXTRACT_SPECS[table_name]
    target_spec = STORED_SPECS[
        "schedule" if table_name == "course_schedule" else table_name
    ]
    columns = list(
        dict.fromkeys([*spec.key, *target_spec.columns, *target_spec.derived])
    )
    status = F.expr(
        f"coalesce(status, IF(_orphan, '{spec.orphan_status}', '{LOADED}'))"
    )
    is_rejected = F.col("status") != LOADED
    record = F.struct(*(column for column in spec.columns if column != "password_text"))

    row_count = validated_df.count()
    is_large = row_count > rows_per_task(store.spark)
    flag_orphans = (
        constraints.flag_orphans_of_many if is_large else constraints.flag_orphans
    )
    df = flag_orphans(validated_df, spec, parent_tables, "_orphan")
    # The writer sorts rows to split the output. Partitioning on all their values avoids skew.
    df = repartition_by_row_count(df, row_count, *validated_df.drop("password").columns)
    df = df.withColumn("status", status).withColumn(
        "record", F.when(is_rejected, record)
    )
    df = add_derived_columns(coerce_types(df, target_spec), target_spec)
    metrics = Observation()
    df = df.observe(
        metrics,
        F.expr("coalesce(sum(copies), 0) AS rows_read"),
        F.expr("coalesce(sum(copies - 1), 0) AS copies_dropped"),
        F.count_if(is_rejected).alias("rows_refused"),
    )
    store.replace_apart(
        df,
        is_rejected,
        (quarantine_table_name(table_name), ["status", "record"]),
        (table_name, columns),
    )
    if table_name == "course_schedule":
        _normalize_schedule(store)
    log.info("Loaded %s: %s", table_name, metrics.get)
    return LoadCounts(**metrics.get)


def _deduplicate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate identical rows, counting them in ``copies``, and flag remaining key conflicts.

    The duplicate check only needs the key columns. Full rows are read once in either case.
    """
    if not constraints.has_duplicate_keys(df, spec, df.count()):
        return df.withColumn("copies", F.lit(1))
    # Duplicates have different ciphertexts, so compare their passwords by fingerprint.
    deduped_df = df.groupBy(*df.drop("password").columns).agg(
        F.count("*").alias("copies"),
        *(
            F.first(column).alias(column)
            for column in df.columns
            if column == "password"
        ),
    )
    deduped_df, row_count = materialize_counted(deduped_df.drop("_fingerprint"))
    if not constraints.has_duplicate_keys(deduped_df, spec, row_count):
        return deduped_df
    deduped_df = flag_matches(
        deduped_df,
        constraints.find_duplicate_keys(deduped_df, spec),
        spec.key,
        "_clash",
    )
    status = F.coalesce("status", F.when(F.col("_clash"), constraints.DUPLICATE_KEY))
    return deduped_df.withColumn("status", status).drop("_clash")


def _normalize_schedule(store: Store) -> None:
    """Normalize meetings into ``schedule`` (one row per slot) and a course-slot bridge table."""
    spec = STORED_SPECS["schedule"]
    meetings = store["course_schedule"].withColumn(
        "source_schedule_id", F.lit(None).cast("bigint")
    )
    store.replace(spec.name, meetings.select(*spec.columns).distinct())
    slots = store[spec.name]
    if not constraints.find_duplicate_keys(slots, spec).isEmpty():
        # Resolve id collisions: the first slot keeps its id and the others are assigned new ones.
        conflicting_slots = slots.subtract(
            first_row_per_group(slots, spec.key, spec.columns)
        )
        renumbered = assign_ids(
            conflicting_slots, "_new_id", spec.columns, next_id(slots, "schedule_id")
        )
        meetings = skew_safe_join(
            meetings, renumbered, spec.columns, "left"
        ).withColumns(
            {
                "source_schedule_id": F.when(
                    F.isnotnull("_new_id"), F.col("schedule_id")
                ),
                "schedule_id": F.coalesce("_new_id", "schedule_id"),
            }
        )
        store.replace(spec.name, meetings.select(*spec.columns).distinct())
    store.replace(
        "course_schedule", meetings.select(*STORED_SPECS["course_schedule"].columns)
    )
