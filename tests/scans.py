"""Helpers for collecting task input, shuffle and output metrics from a Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, log_dir: Path, action: Callable[[], object]) -> int:
    """Run an action, logging events to a new directory, and return the total records read."""
    return sum(
        get_metric_per_task(
            collect_task_metrics(spark, log_dir, action), "Records Read"
        )
    )


def get_metric_per_task(task_metrics: list[dict], metric_name: str) -> list[int]:
    """Return the named input, output or shuffle metric for each task."""
    groups = (
        group
        for task in task_metrics
        for group in task.values()
        if isinstance(group, dict)
    )
    return [group[metric_name] for group in groups if metric_name in group]


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action, logging events to a new directory, and return the metrics for each task."""
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (log_dir / "events").read_text(encoding="utf-8").splitlines()
    )
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
