"""Monitor the request feed for delays, heavy hitters and bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import (
    MICROS_PER_SECOND,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from rollbook.operators.ordered import first_row_per_group, add_running_total
from rollbook.operators.skew import skew_safe_join
from rollbook.schema import STUDENT_COURSE_KEY, REQUEST_SPEC
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, open_tables

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch with n counters has an error below 4 / n of all rows. This many counters
# per reportable ID keep the error below a fifth of the requested share.
_COUNTERS_PER_ID = 20


def approx_request_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily p50, p95 and p99 delay between ``requested_at`` and ``received_at``."""
    requests = open_tables(spark, source)[REQUEST_SPEC.name].select(
        "request_id",
        F.col("requested_at").cast("date").alias("request_day"),
        (to_micros("received_at") - to_micros("requested_at")).alias("delay"),
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        requests.distinct()
        .groupBy("request_day")
        .agg(
            F.count("*").alias("requests"),
            F.max("delay").alias("max_micros"),
            *(
                quantiles[index].alias(f"p{p}_micros")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find courses and students that account for at least ``share`` of a day's received rows.

    Small sketches are built in a single pass, and only the sketches are shuffled. Every ID that
    reaches the share is returned, and no ID with less than half of it is.
    """
    threshold = 0.75 * share
    top_k_args = f"{int(1 / threshold) + 1}, {int(_COUNTERS_PER_ID / share)}"
    return (
        open_tables(spark, source)[REQUEST_SPEC.name]
        .groupBy(F.col("received_at").cast("date").alias("request_day"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(course_id, {top_k_args}) AS course"),
            F.expr(f"approx_top_k(student_id, {top_k_args}) AS student"),
        )
        .unpivot(["request_day", "day_rows"], ["course", "student"], "key_type", "top")
        .selectExpr("*", "inline(top) AS (key_id, approx_rows)")
        .where(f"key_id IS NOT NULL AND approx_rows >= {threshold} * day_rows")
        .select("request_day", "key_type", "key_id", "day_rows", "approx_rows")
    )


def request_bursts(
    spark: SparkSession, source: Source, min_requests: int = 20, seconds: int = 60
) -> DataFrame:
    """Find students with at least ``min_requests`` requests in a sliding window of ``seconds``.

    A sliding window overlaps at most two tumbling windows, so only students with at least half that
    many requests in one tumbling window are candidates. The sliding count is a running total that
    adds one per request and subtracts one when it leaves the window, so the cost stays linear
    regardless of burst density.
    """
    window_micros = seconds * MICROS_PER_SECOND
    requests = open_tables(spark, source)[REQUEST_SPEC.name].select(
        "request_id", *STUDENT_COURSE_KEY, to_micros("requested_at").alias("instant")
    )
    tumbling_counts = requests.groupBy(
        "student_id", floor_to_multiple("instant", window_micros)
    ).count()
    candidates = (
        tumbling_counts.where(2 * F.col("count") >= min_requests)
        .select("student_id")
        .distinct()
    )
    candidate_requests = materialize(
        skew_safe_join(requests, materialize(candidates), "student_id").distinct()
    )

    deltas_expr = f"stack(2, instant, 1, instant + {window_micros}, -1) AS (t, step)"
    deltas = candidate_requests.selectExpr("student_id", deltas_expr)
    net_deltas = deltas.groupBy("student_id", "t").agg(F.sum("step").alias("step"))
    sliding_counts = add_running_total(
        net_deltas, ["student_id"], ["t"], F.col("step"), "load", sized_by=deltas
    )
    bursts = sliding_counts.where(F.col("load") >= min_requests)
    peaks = first_row_per_group(bursts, ["student_id"], [F.desc("load"), "t"])
    totals = candidate_requests.groupBy("student_id").agg(
        F.count("*").alias("total_requests"),
        F.count_distinct("course_id").alias("distinct_courses"),
    )
    return peaks.select(
        "student_id",
        F.col("load").alias("peak_requests"),
        from_micros("t").alias("peak_at"),
    ).join(totals, "student_id")
