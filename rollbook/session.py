"""Create a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A micro-batch of a few megabytes still gets several tasks. Large shuffles are not affected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    # Loops and micro-batches reuse more distinct stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Active overrides: (session, setting) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. On a cluster leave ``master`` unset."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily set a Spark config to true. The last concurrent context to exit restores it."""
    key = (spark, setting)
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(key) or (
            0,
            spark.conf.get(setting),
        )
        spark.conf.set(setting, "true")
        _conf_overrides[key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop(key)
            if ref_count > 1:
                _conf_overrides[key] = (ref_count - 1, original_value)
            else:
                spark.conf.set(setting, original_value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Each job inherits the caller's job group. Results are returned in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def run_per_table(
    spark: SparkSession, table_names: Iterable[str], job: Callable[[str], T]
) -> dict[str, T]:
    """Run a job for each table concurrently and return the results keyed by table name."""
    table_names = list(table_names)
    return dict(
        zip(
            table_names,
            run_concurrently(spark, [partial(job, name) for name in table_names]),
        )
    )
