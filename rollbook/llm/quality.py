"""Quality filter for documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches, with_columns
from rollbook.llm.corpus import (
    map_batches,
    map_blocks,
    read_table,
    sanitize_text,
    write_step,
)
from rollbook.llm.robust_covariance import fit_cohorts, shrink_fits, squared_mahalanobis
from rollbook.llm.text_statistics import STATISTICS, compute_text_statistics
from rollbook.operators.skew import skew_safe_join

# Feature expressions mapped to their minimum standard deviations. Before the log transform, each
# proportion is offset by the level below which it carries no quality signal. The first three vary
# far above their floors in any prose. The others are often 0 for most of a cohort, so lack variance.
FEATURES = {
    "ln(word_chars / n_words)": 0.005,
    "ln(n_capitals / word_chars + 0.03)": 0.02,
    "ln(n_punctuation / word_chars + 0.02)": 0.02,
    "ln(n_symbols / word_chars + 0.01)": 0.15,
    "ln(n_digits / word_chars + 0.08)": 0.15,
    "ln(n_repeat_words / n_words + 0.12)": 0.15,
    "ln(n_dup_line_words / n_words + 0.1)": 0.15,
}

# Grouping columns of each cohort level, from finest to coarsest.
_COHORT_LEVELS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class OutlierConfig:
    """Base rule thresholds, and outlier detection settings for the documents that pass them.

    ``support`` is the fraction of a cohort used for fitting. A fit on ``half_trust`` documents has
    the same weight as its parent cohort's fit. Documents beyond ``max_distance`` are outliers.
    Normally distributed data would rarely exceed 5.5, but short texts have heavier-tailed statistics.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    half_trust: int = 20
    max_distance: float = 9.0


def evaluate_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return doc_id, the text statistics, base_failed, the Mahalanobis ``distance`` and kept.

    Documents that pass the base rules are scored against the robust fit for their language and
    source. That fit is shrunk toward the language fit, the language fit toward the corpus fit, and
    the corpus fit toward a wide prior. Smaller cohorts shrink more, so one rule covers all sizes.

    Returns one row per input row regardless of id, and duplicate rows each contribute to the fit.
    Null and empty texts have all-zero counts and fail the base rules. A null language or source is
    treated as a distinct value. Identical documents are at distance 0 from their own fit. Empty
    input gives empty output. Other columns are ignored.
    """
    input_df = docs.select(
        "doc_id",
        *(F.col(name).cast("string") for name in _COHORT_LEVELS[0]),
        sanitize_text(),
    )
    stats_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    stats_df = map_blocks(
        input_df,
        _compute_block_statistics,
        f"{input_df.drop('text').schema.toDDL()}, {stats_schema}",
    )
    too_short = f"n_words < {max(config.min_words, 1)}"
    too_repetitive = f"100 * n_repeat_words > {config.max_repeat_percent} * n_words"
    features_df = write_step(
        stats_df.withColumn("base_failed", F.expr(f"{too_short} OR {too_repetitive}"))
        .withColumn(
            "vector", F.expr(f"IF(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
        .withColumn("group", _cohort_id(_COHORT_LEVELS[0]))
    )
    valid_df = features_df.where("NOT base_failed")
    cohorts = F.posexplode(F.array(*map(_cohort_id, _COHORT_LEVELS))).alias(
        "width", "cohort"
    )
    points = write_step(valid_df.select("group", "vector", cohorts))
    group_fits = write_step(_fit_groups(points, config))
    return (
        skew_safe_join(features_df, group_fits, "group", "left")
        .withColumn("distance", F.sqrt(squared_mahalanobis(len(FEATURES))))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("distance") <= config.max_distance)
        )
        .select("doc_id", *STATISTICS, "base_failed", "distance", "kept")
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the quality filter."""
    scored = evaluate_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "distance")


def _cohort_id(columns: tuple[str, ...]) -> Column:
    return F.xxhash64(
        F.to_json(F.struct(F.lit(len(columns)).alias("columns"), *columns))
    )


def _fit_groups(points: DataFrame, config: OutlierConfig) -> DataFrame:
    """Return one fit per ``group``, blended from its three cohort levels."""
    fits = fit_cohorts(
        points.select("cohort", "vector"), list(FEATURES.values()), config.support
    )
    group_counts = points.groupBy("group", "width", "cohort").count()
    cohort_sizes = group_counts.groupBy("cohort").agg(F.sum("count").alias("count"))
    coarsest_first = (
        "sort_array(collect_list(struct(width, count, center, whitening)), false)"
    )
    grouped_fits = skew_safe_join(
        group_counts.drop("count"), fits.join(cohort_sizes, "cohort"), "cohort"
    ).groupBy("group")
    return map_batches(
        grouped_fits.agg(F.expr(coarsest_first).alias("fits")),
        partial(_blend_cohort_fits, config.half_trust),
        "group bigint, center array<double>, whitening array<double>",
    )


def _blend_cohort_fits(half_trust: int, batches: Batches) -> Batches:
    for batch in batches:
        centers, whitenings = zip(
            *(shrink_fits(fits, half_trust) for fits in batch["fits"].to_pylist())
        )
        yield with_columns(
            batch.select(["group"]), center=centers, whitening=whitenings
        )


def _compute_block_statistics(block: pa.RecordBatch) -> pa.RecordBatch:
    return with_columns(
        block.drop_columns("text"), **compute_text_statistics(block["text"])
    )
