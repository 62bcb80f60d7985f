"""Table-level validation of schema constraints, which Parquet does not enforce."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import text_width
from rollbook.operators.portions import repartition_by_row_count, rows_per_task
from rollbook.operators.skew import flag_matches
from rollbook.schema import Field, TableSpec, id_column
from rollbook.session import run_per_table
from rollbook.sources.merge import Batch, written_ids
from rollbook.sources.tables import Tables

DUPLICATE_KEY = "DUPLICATE_KEY"

# When sampling for hot keys, the expected sample size for a key with enough rows to fill a task.
_SAMPLE_ROWS_PER_TASK = 100


class RowRule(NamedTuple):
    """A constraint on one column. ``kind`` is ``not_null``, ``length`` or the field's check kind."""

    kind: str
    field: Field

    @property
    def broken(self) -> Column:
        """Return a condition that is true if a row violates the rule. Null counts as passing."""
        if self.kind == "not_null":
            return F.isnull(self.field.name)
        if self.kind == "length":
            return field_length(self.field) > self.field.width
        return ~self.field.check.passes(self.field.name)

    @property
    def status(self) -> str:
        """Return the violation status. Length violations use the field's check status, if any."""
        if self.kind == "not_null":
            return "MISSING_VALUE"
        return self.field.check.status if self.field.check else "TOO_LONG"


def field_length(field: Field) -> Column:
    """Return the length of a field's value, in the same unit as its declared width."""
    return (
        F.octet_length(field.name) if field.width_in_bytes else text_width(field.name)
    )


def build_row_rules(spec: TableSpec) -> list[RowRule]:
    """Return the row-level rules in priority order: not-null, length, then check constraints."""
    return [
        *(RowRule("not_null", field) for field in spec.fields if field.required),
        *(RowRule("length", field) for field in spec.fields if field.width),
        *(RowRule(field.check.kind, field) for field in spec.fields if field.check),
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return F.coalesce(
        reduce(lambda a, b: a | b, conditions, F.lit(False)), F.lit(False)
    )


def first_violation(rules: Iterable[RowRule]) -> Column:
    """Return the status of the first rule that a row violates, or null if all rules pass."""
    statuses = [F.when(rule.broken, rule.status) for rule in rules]
    return F.coalesce(*statuses, F.lit(None).cast("string"))


def get_parent_keys(field: Field, parents: Tables) -> DataFrame:
    """Return the parent table's keys, aliased to the foreign key column name."""
    return parents[field.parent].select(
        F.col(id_column(field.parent)).alias(field.name)
    )


def flag_orphans(
    rows: DataFrame,
    spec: TableSpec,
    parents: Tables,
    name: str,
    batch: Batch | None = None,
) -> DataFrame:
    """Flag rows in which a non-null foreign key has no matching parent row.

    Also pass the rows as ``batch`` if the input may be much smaller than the parent tables.
    """
    rows = rows.withColumn(name, F.lit(False))
    for field in spec.foreign_keys:
        parent_keys = get_parent_keys(field, parents)
        parent_keys = batch.narrow(parent_keys, field.name) if batch else parent_keys
        rows = flag_matches(rows, parent_keys, [field.name], "_known")
        is_orphan = F.expr(f"{name} OR ({field.name} IS NOT NULL AND NOT _known)")
        rows = rows.withColumn(name, is_orphan).drop("_known")
    return rows


def flag_orphans_of_many(
    rows: DataFrame, spec: TableSpec, parents: Tables, name: str
) -> DataFrame:
    """Flag orphans like ``flag_orphans``, optimized for very large inputs that are cheap to rescan.

    Only the distinct foreign key values are shuffled for comparison with the parent keys. The input
    is then joined to the missing ids, which needs a sort only if they are too many to broadcast.
    """
    foreign_keys = {field.name: field for field in spec.foreign_keys}

    def find_missing_ids(key: str) -> DataFrame:
        referenced_ids = rows.selectExpr(key, "true AS _missing").dropna()
        all_ids = referenced_ids.union(
            get_parent_keys(foreign_keys[key], parents).selectExpr(key, "false")
        )
        grouped = all_ids.groupBy(key).agg(F.every("_missing").alias("_missing"))
        return written_ids(grouped.where("_missing").select(key))

    flagged = rows.withColumn(name, F.lit(False))
    for key, missing_ids in run_per_table(
        rows.sparkSession, foreign_keys, find_missing_ids
    ).items():
        flagged = flag_matches(flagged, missing_ids, [key], "_missing")
        flagged = flagged.withColumn(name, F.expr(f"{name} OR _missing")).drop(
            "_missing"
        )
    return flagged


def has_duplicate_keys(rows: DataFrame, spec: TableSpec, row_count: int) -> bool:
    """Run an exact check for duplicate keys, using ``row_count`` to size the partitions.

    A small sample is checked first, which catches hot keys without shuffling all their rows to one
    task. If the sample has no duplicates, all keys are compared.
    """
    keys = rows.select(*spec.key)
    partition_size = rows_per_task(rows.sparkSession)
    if row_count > partition_size:
        sampled_keys = keys.sample(
            min(_SAMPLE_ROWS_PER_TASK / partition_size, 1.0), seed=0
        )
        if not find_duplicate_keys(sampled_keys, spec).isEmpty():
            return True
    return not find_duplicate_keys(
        repartition_by_row_count(keys, row_count, *spec.key), spec
    ).isEmpty()


def find_duplicate_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each duplicate key with its ``row_count``."""
    return (
        rows.groupBy(*spec.key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )
