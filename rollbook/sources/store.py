"""A versioned store of Parquet tables with atomic multi-table commits.

Each version writes to its own directory tree, and a small JSON manifest lists the folders that make
up each table. Publishing the manifest is the commit, so readers see all of a change or none of it,
and partial output from an interrupted job is never read. Nothing is overwritten or deleted::

    _versions/000000000002.json
    v00000001-<random>/enrollment/                       a table, written once
    v00000001-<random>/landed_request/day=2026-06-12/    a partition, appended to twice
    v00000002-<random>/landed_request/day=2026-06-12/

A store supports one writer at a time. Versions are consecutive from 1 and must all be retained.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources import revisions
from rollbook.sources.files import SharedPath, TemporaryFolder
from rollbook.sources.layout import Layout, parse_partition_value
from rollbook.sources.scratch import short_lived_scratch

log = logging.getLogger(__name__)

_UNPARTITIONED = ""

Selection = tuple[str, list[str]]


class Store(Mapping[str, DataFrame]):
    """The latest version of a store, plus the changes made through this instance.

    Changes are visible to this instance immediately, and to other readers after ``commit``. A
    DataFrame remains a snapshot of the table at the time it was read.
    """

    def __init__(self, spark: SparkSession, root: object) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.version = self._latest_version()
        self._tables: dict[str, dict] = {}
        self._applied: dict[str, int] = {}
        self._start_tree()
        if self.version:
            manifest = json.loads(self._listing(self.version).read_text())
            self._tables = manifest["tables"]
            self._applied = manifest["applied"]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def schema(self, name: str) -> StructType:
        """Return a table's schema without opening its files."""
        return StructType.fromJson(self._table(name)["schema"])

    def layout(self, name: str) -> Layout | None:
        """Return a table's layout, or None if it is unpartitioned."""
        layout = self._table(name)["layout"]
        return Layout(*layout[:2], *map(tuple, layout[2:])) if layout else None

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return a table's current data folders, grouped by partition."""
        return {
            partition: [
                path if ":/" in path else f"{self.root}/{path}" for path in paths
            ]
            for partition, paths in self._table(name)["folders"].items()
        }

    def paths(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to the given partitions."""
        folders = self.folders(name)
        selected = folders if partitions is None else set(partitions)
        return [
            path
            for partition in sorted(selected)
            for path in folders.get(partition, [])
        ]

    def key(self, name: str) -> list[str] | None:
        """Return a table's upsert key, or None if it has none."""
        return self._table(name).get("key")

    def changed_in(self, name: str) -> int:
        """Return the version in which a table was last written to."""
        return self._table(name).get("changed", 0)

    def read(
        self,
        name: str,
        partitions: Iterable[str] | None = None,
        choose: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a table or the given partitions, using ``choose`` to filter by key."""
        df = choose(self.read_folders(name, self.paths(name, partitions)))
        key = self.key(name)
        return revisions.resolve_current_rows(df, key) if key else df

    def read_folders(self, name: str, paths: list[str]) -> DataFrame:
        """Read the given folders of a table without resolving revisions."""
        schema = self.schema(name)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._no_rows(schema)
        )

    def highest(self, name: str, column: str) -> int | None:
        """Return a column's maximum id. The result is cached, so only new folders are scanned."""
        paths = {self._listed_as(path): path for path in self.paths(name)}
        max_id, covered_paths = (
            self._table(name).setdefault("highest", {}).get(column, (None, []))
        )
        if not set(covered_paths) <= set(paths):
            max_id, covered_paths = None, []
        new_df = self.read_folders(
            name, [paths[key] for key in set(paths) - set(covered_paths)]
        )
        max_row = (
            new_df.select(F.greatest(column, F.lit(max_id)))
            .orderBy(F.desc(column))
            .first()
        )
        max_id = max_row[0] if max_row else max_id
        self._table(name)["highest"][column] = (max_id, list(paths))
        return max_id

    def note_highest(self, name: str, column: str, max_id: int | None) -> None:
        """Cache a column's maximum id so that ``highest`` can skip the existing folders."""
        covered_paths = [self._listed_as(path) for path in self.paths(name)]
        self._table(name).setdefault("highest", {})[column] = (max_id, covered_paths)

    def next_id(self, name: str, column: str) -> int:
        """Return the next available id, or 1 if the table is empty or missing."""
        max_id = self.highest(name, column) if name in self else None
        return (max_id or 0) + 1

    def create(
        self, name: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "layout": layout,
            "folders": {},
        }
        self._add(name, {})

    def link(self, name: str, schema: StructType, paths: Iterable[str]) -> None:
        """Register existing Parquet files as a table. The files must not change."""
        self.create(name, schema)
        for path in paths:
            self._add(name, {_UNPARTITIONED: str(SharedPath(self.spark, path))})

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | None = None,
        partitions: Collection[str] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append rows, matching columns by name. A missing table is created with ``layout``.

        If given, ``partitions`` must cover all the rows. Listing only a few partitions avoids a
        shuffle. ``options`` are passed to the Parquet writer.
        """
        if name not in self:
            self.create(name, rows.schema, layout)
        rows, layout = rows.selectExpr(
            *_build_cast_exprs(self.schema(name))
        ), self.layout(name)
        folder = self._new_folder(name)
        options = {**(layout.write_options if layout else {}), **(options or {})}

        def get_partition_path(partition: str) -> SharedPath:
            return folder / f"{layout.label}={partition}"

        if layout is None:
            written_paths = {_UNPARTITIONED: str(folder)}
            rows.write.options(**options).parquet(str(folder))
        elif partitions is not None and len(partitions) == 1:
            written_paths = {
                partition: str(get_partition_path(partition))
                for partition in partitions
            }
            layout.sort(rows).write.options(**options).parquet(*written_paths.values())
        else:
            writer = layout.arrange(rows, partitions).write.options(**options)
            written_paths = self._write_parts(writer, layout.label, get_partition_path)
        self._add(name, written_paths)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        layout: Layout,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Upsert rows by key, appending a revision instead of rewriting existing data.

        The key must determine the partition, and each key may be upserted once per version. A row
        with ``revisions.TOMBSTONE_COLUMN`` set deletes its key.
        """
        self.append(
            name, revisions.with_revision(rows, self.version + 1), layout, partitions
        )
        self._table(name)["key"] = key

    def replace(self, name: str, rows: DataFrame, layout: Layout | None = None) -> None:
        """Replace the whole table with the given rows."""
        self.create(name, rows.schema, layout)
        self.append(name, rows)

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Replace only the given partitions. All rows must belong to those partitions."""
        self.unlist(name, self.paths(name, partitions))
        self.append(name, rows, partitions=partitions)

    def unlist(self, name: str, paths: Iterable[str]) -> None:
        """Remove folders from a table's manifest entry. Their files stay on disk."""
        metadata = self._table(name)
        removed_paths = set(map(self._listed_as, paths))
        metadata["folders"] = {
            partition: remaining_paths
            for partition, current_paths in metadata["folders"].items()
            if (
                remaining_paths := [
                    path for path in current_paths if path not in removed_paths
                ]
            )
        }

    def replace_apart(
        self,
        rows: DataFrame,
        condition: Column,
        if_true: Selection,
        if_false: Selection,
    ) -> None:
        """Replace two tables in one pass, splitting rows on a condition that must never be null.

        Each target is a pair of table name and columns to select.
        """
        (true_table, true_columns), (false_table, false_columns) = if_true, if_false
        split_df = rows.select(
            *(F.when(condition, F.col(name)).alias(name) for name in true_columns),
            *(F.when(~condition, F.col(name)).alias(name) for name in false_columns),
            condition.alias("part"),
        )
        folders = {
            "true": self._new_folder(true_table),
            "false": self._new_folder(false_table),
        }
        written_paths = self._write_parts(split_df.write, "part", folders.get)
        for partition, (table, columns) in {"true": if_true, "false": if_false}.items():
            paths = [written_paths[partition]] if partition in written_paths else []
            self.link(table, rows.select(*columns).schema, paths)

    def hide_column(self, name: str, column: str) -> None:
        """Drop a column from a table's schema without rewriting the files."""
        remaining_fields = [
            field for field in self.schema(name) if field.name != column
        ]
        self._table(name)["schema"] = StructType(remaining_fields).jsonValue()

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Its files stay on disk."""
        self._tables.pop(name, None)

    def start_over(self) -> None:
        """Drop all tables and clear the record of applied batches."""
        self._tables, self._applied = {}, {}

    def is_applied(self, batch_id: str, sequence: int = 0) -> bool:
        """Check whether a batch was committed. A stream uses one id with increasing sequences."""
        return self._applied.get(batch_id, -1) >= sequence

    def commit(self, batch_id: str | None = None, sequence: int = 0) -> None:
        """Publish all changes. Raises ``FileExistsError`` if another writer committed first."""
        applied = (
            self._applied if batch_id is None else {**self._applied, batch_id: sequence}
        )
        manifest = json.dumps({"applied": applied, "tables": self._tables})
        self._listing(self.version + 1).publish_text(manifest)
        self.version, self._applied = self.version + 1, applied
        self._start_tree()
        log.info("Committed version %d of %s", self.version, self.root)

    @contextmanager
    def transaction(
        self, batch_id: str | None = None, sequence: int = 0
    ) -> Iterator[None]:
        """Commit the changes made in the block, or roll them back if it fails.

        The block's scratch tables are deleted either way.
        """
        snapshot = deepcopy((self._tables, self._applied))
        try:
            with short_lived_scratch(self.spark):
                yield
            self.commit(batch_id, sequence)
        except BaseException:
            self._tables, self._applied = snapshot
            self._start_tree()
            raise

    def _listing(self, version: int) -> SharedPath:
        return self.root / f"_versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by binary search, as streaming soon creates too many to list."""
        upper_bound = 1
        while self._listing(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._listing(n).exists()
        )

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise KeyError(f"The store at {self.root} has no table {name}")
        return self._tables[name]

    def _start_tree(self) -> None:
        self._tree, self._writes = (
            f"v{self.version + 1:08d}-{uuid4().hex[:12]}",
            Counter(),
        )

    def _new_folder(self, name: str) -> SharedPath:
        """Allocate a table folder in the next version. A second write goes to ``<name>.2``."""
        self._writes[name] += 1
        return self.root / f"{self._tree}/{name}.{self._writes[name]}".removesuffix(
            ".1"
        )

    def _write_parts(
        self,
        writer: DataFrameWriter,
        partition_column: str,
        get_partition_path: Callable[[str], SharedPath],
    ) -> dict[str, str]:
        """Stage all partitions in one pass, move each into place, and return their final paths."""
        staging = TemporaryFolder(self.root / "_staging")
        written_paths = {}
        try:
            writer.partitionBy(partition_column).parquet(str(staging))
            for entry in staging.names():
                if entry.startswith(f"{partition_column}="):
                    folder = get_partition_path(parse_partition_value(entry))
                    (staging / entry).rename(folder)
                    written_paths[parse_partition_value(entry)] = str(folder)
        finally:
            staging.remove()
        return written_paths

    def _add(self, name: str, written_paths: Mapping[str, str]) -> None:
        self._table(name)["changed"] = self.version + 1
        for partition, path in written_paths.items():
            self._table(name)["folders"].setdefault(partition, []).append(
                self._listed_as(path)
            )

    def _listed_as(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _no_rows(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(1).selectExpr(*_build_cast_exprs(schema, "NULL")).limit(0)
        )


def _build_cast_exprs(schema: StructType, value: str | None = None) -> list[str]:
    dtypes = {f"`{field.name}`": field.dataType.simpleString() for field in schema}
    return [
        f"CAST({value or name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    ]
