"""Intermediate tables, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor and cuts the lineage of a loop. Unlike a
checkpoint it also has a true size, from which Spark decides whether it may be broadcast.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.files import SharedPath, TemporaryFolder

log = logging.getLogger(__name__)

# Disabling dictionary encoding speeds up writes and keeps on-disk size closer to in-memory size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
_is_compressed: ContextVar[bool] = ContextVar("is_compressed", default=False)
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, int]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the checkpoint folder, falling back to the system temp folder in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.gettempdir()
    return SharedPath(spark, folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path that is cleaned up when the application ends."""
    return str(_new_folder(spark))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = TemporaryFolder(get_shared_folder(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


@contextmanager
def compressed_scratch() -> Iterator[None]:
    """Compress the block's scratch tables with zstd, trading CPU time for space on large writes."""
    token = _is_compressed.set(True)
    try:
        yield
    finally:
        _is_compressed.reset(token)


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write the rows to scratch space once, and return a DataFrame that reads them back.

    A loop passes its previous table as ``replacing``, which is then deleted if it was materialized.
    """
    return materialize_counted(rows, replacing=replacing)[0]


def materialize_counted(
    rows: DataFrame, where: Column | None = None, replacing: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and count those matching ``where``, or all of them by default."""
    count_expr = F.expr("count(*)") if where is None else F.count_if(where)
    table, metrics = materialize_with_metrics(rows, count=count_expr)
    discard(replacing)
    return table, metrics["count"]


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named aggregate metrics in the same pass."""
    spark = rows.sparkSession
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    writer = rows.observe(
        observation, F.expr("count(*) AS _rows"), *aliased_exprs
    ).write
    folder = _new_folder(spark)
    writer.options(**_write_options()).parquet(str(folder))
    table = spark.read.schema(rows.schema).parquet(str(folder))
    metrics = observation.get
    log.debug("Wrote %d intermediate rows to %s", metrics["_rows"], folder)
    _materialized_tables[table] = (folder, metrics.pop("_rows"))
    return table, metrics


def materialize_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Deduplicate by key and materialize with one bucket per shuffle partition."""
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize_in_buckets(rows.dropDuplicates(list(key)), num_buckets, *key)


def materialize_in_buckets(rows: DataFrame, num_buckets: int, *key: str) -> DataFrame:
    """Materialize the rows as a bucketed table, so later joins on the key do not shuffle them.

    Spark reads bucket metadata from the catalog, so the table is registered just until it is opened.
    """
    spark = rows.sparkSession
    name = f"rollbook_scratch_{uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    folder = _new_folder(spark)
    writer = rows.write.bucketBy(min(num_buckets, max_buckets), *key)
    writer.saveAsTable(name, "parquet", path=str(folder), **_write_options())
    try:
        table = spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
    _materialized_tables[table] = (folder, table.count())
    return table


def discard(*tables: DataFrame | None) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_tables:
            folder, _ = _materialized_tables.pop(table)
            folder.remove()


def get_materialized_count(rows: DataFrame) -> int | None:
    """Return the row count of a materialized table, or None for any other DataFrame."""
    _, count = _materialized_tables.get(rows, (None, None))
    return count


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and scans no rows."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _write_options() -> dict[str, str]:
    return (
        {**_WRITE_OPTIONS, "compression": "zstd"}
        if _is_compressed.get()
        else _WRITE_OPTIONS
    )


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(_block_folder.get() or _get_application_folder(spark))


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = TemporaryFolder(get_shared_folder(spark))
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]
