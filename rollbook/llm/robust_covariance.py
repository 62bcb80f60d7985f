"""Minimum covariance determinant (MCD) estimates for many cohorts at once, without subsampling.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits a cohort to the rows nearest
to its current fit, which lowers the determinant. Each C-step is one aggregation: tasks sum moments
by narrow distance bands, and the nearest bands give the next fit. No task collects a cohort's rows.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize, materialize_counted

# The final reweighting step uses all rows whose squared distance is within this chi-square quantile.
_REWEIGHTING_QUANTILE = 0.975

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_BANDS_PER_LOG_UNIT = 16
_CONVERGENCE_TOLERANCE = 0.01

_FIT_KEY_COLUMNS = ["cohort", "attempt"]
_FIT_SCHEMA = (
    "cohort bigint, attempt int, center array<double>, whitening array<double>, "
    "log_det double, change double"
)


def fit_cohorts(
    points: DataFrame, floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Estimate ``center`` and ``whitening`` of the ``vector`` column for each ``cohort``.

    Each fit uses ``support_fraction`` of a cohort's rows. A feature that is constant in most rows
    would make the covariance singular, so any direction whose standard deviation is below ``floors``
    is raised to that minimum. Other directions are unchanged. C-steps run from two initial fits,
    mean with standard deviation and median with IQR, until no determinant decreases by 1%. The fit
    with the lower determinant is then reweighted.
    """
    fits, n_unconverged = materialize_counted(_starts(points, floors))
    while n_unconverged:
        next_fits = _refit(
            skew_safe_join(points, fits, "cohort"),
            floors,
            support_fraction,
            support_fraction,
        )
        is_unconverged = F.col("change") < -_CONVERGENCE_TOLERANCE
        fits, n_unconverged = materialize_counted(
            next_fits, is_unconverged, replacing=fits
        )
    min_det_fit = F.min_by(F.struct("*"), F.struct("log_det", "attempt")).alias("fit")
    best_fits = materialize(fits.groupBy("cohort").agg(min_det_fit).select("fit.*"))
    threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, len(floors))
    inliers = skew_safe_join(points, best_fits, "cohort").where(
        squared_mahalanobis(len(floors)) <= threshold
    )
    reweighted = _refit(inliers, floors, 1.0, _REWEIGHTING_QUANTILE)
    return materialize(reweighted.select("cohort", "center", "whitening"))


def squared_mahalanobis(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under the fit in the same row."""

    def whitened_component_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * n_features + col}] * (vector[{col}] - center[{col}])"
            for col in range(row + 1)
        )

    return F.expr(
        " + ".join(
            f"pow({whitened_component_sql(row)}, 2)" for row in range(n_features)
        )
    )


def whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the whitening matrix (inverse Cholesky factor), flattened in row-major order."""
    return np.linalg.inv(np.linalg.cholesky(covariance)).ravel()


def shrink_fits(fits: Sequence[dict], half_trust: int) -> tuple[np.ndarray, np.ndarray]:
    """Combine cohort fits, ordered coarsest to finest, into one center and whitening matrix.

    Each fit is shrunk toward the previous estimate, and the first toward an identity covariance.
    Its weight is 0.5 when its row ``count`` equals ``half_trust``, and the odds of that weight grow
    with the fourth power of the count.
    """
    center = np.array(fits[0]["center"])
    covariance = np.eye(len(center))
    for fit in fits:
        weight = 1 / (1 + (half_trust / fit["count"]) ** 4)
        shift = fit["center"] - center
        whitening = np.reshape(fit["whitening"], covariance.shape)
        adjusted_cov = np.linalg.inv(whitening.T @ whitening) + (1 - weight) * np.outer(
            shift, shift
        )
        center = center + weight * shift
        covariance = (1 - weight) * covariance + weight * adjusted_cov
    return center, whitening_matrix(covariance)


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF, using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        exp((shape + n) * log(x) - x - lgamma(shape + n + 1)) for n in range(200)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Return two initial diagonal fits per cohort: mean/standard deviation and median/IQR.

    Both use per-feature histograms, whose bins distribute a large cohort across many tasks.
    """
    values = points.select("cohort", F.posexplode("vector").alias("at", "value"))
    floor = F.array(*map(F.lit, floors))[F.col("at")]
    rounded = (F.round(F.col("value") / floor) * floor).alias("value")
    bins = values.groupBy("cohort", "at", floor.alias("floor"), rounded).count()
    statistics = bins.groupBy("cohort", "at", "floor").agg(
        F.expr("sum(value * count) / sum(count) AS mean"),
        F.expr("sum(value * value * count) / sum(count) AS square"),
        F.expr("percentile(value, array(0.25, 0.5, 0.75), count) AS quartiles"),
    )
    estimates_sql = f"""stack(2,
        0, mean, sqrt(greatest(square - mean * mean, 0)),
        1, quartiles[1], (quartiles[2] - quartiles[0]) / {_NORMAL_IQR}
    ) AS (attempt, center, spread)"""
    axes_sql = "sort_array(collect_list(struct(at, center, greatest(spread, floor) AS spread))) AS axes"
    fits = (
        statistics.selectExpr("cohort", "at", "floor", estimates_sql)
        .groupBy(*_FIT_KEY_COLUMNS)
        .agg(F.expr(axes_sql))
    )
    diagonal_sql = (
        "transform(axes, x -> transform(axes, y -> IF(x.at = y.at, 1 / x.spread, 0)))"
    )
    return fits.selectExpr(
        *_FIT_KEY_COLUMNS,
        "axes.center",
        f"flatten({diagonal_sql}) AS whitening",
        "double('inf') AS log_det",
    )


def _refit(
    points: DataFrame, floors: Sequence[float], nearest: float, coverage: float
) -> DataFrame:
    """Refit on the ``nearest`` fraction of rows, taken as the central ``coverage`` of a Gaussian."""
    n_features = len(floors)
    values = [f"vector[{i}]" for i in range(n_features)]
    terms = [*values, *map(" * ".join, combinations_with_replacement(values, 2))]
    moments = F.expr(
        f"array(double(count(*)), {', '.join(f'sum({term})' for term in terms)})"
    )
    band = F.floor(
        F.log1p(squared_mahalanobis(n_features)) * _BANDS_PER_LOG_UNIT
    ).alias("band")
    bands = points.groupBy(*_FIT_KEY_COLUMNS, "log_det", band).agg(
        moments.alias("moments")
    )
    # Consistency correction: truncating a normal distribution reduces its variance by a known factor.
    consistency = coverage / chi_square_cdf(
        chi_square_quantile(coverage, n_features), n_features + 2
    )
    fit_group = partial(_fit_from_bands, np.array(floors), nearest, consistency)
    return bands.groupBy(*_FIT_KEY_COLUMNS).applyInArrow(
        lambda table: fit_group(table), _FIT_SCHEMA
    )


def _fit_from_bands(
    floors: np.ndarray, nearest: float, consistency: float, bands: pa.Table
) -> pa.Table:
    """Compute the next fit from one fit's distance bands. The cutoff band gets a fractional weight."""
    n_features = len(floors)
    prev_fit = bands.slice(0, 1).to_pylist()[0]
    moments = np.stack(bands.sort_by("band")["moments"].to_numpy())
    counts = moments[:, 0]
    band_weights = np.clip(
        (nearest * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
    )
    means = band_weights @ moments[:, 1:] / (band_weights @ counts)
    center = means[:n_features]
    second_moments = np.zeros((n_features, n_features))
    second_moments[np.triu_indices(n_features)] = second_moments.T[
        np.triu_indices(n_features)
    ] = means[n_features:]
    scales = np.outer(floors, floors)
    eigenvalues, eigenvectors = np.linalg.eigh(
        consistency * (second_moments - np.outer(center, center)) / scales
    )
    covariance = (eigenvectors * np.maximum(eigenvalues, 1)) @ eigenvectors.T * scales
    log_det = min(np.linalg.slogdet(covariance).logabsdet, prev_fit["log_det"])
    fit = {
        "center": [center],
        "whitening": [whitening_matrix(covariance)],
        "log_det": [log_det],
        "change": [log_det - prev_fit["log_det"]],
    }
    return pa.table({**{name: bands[name][:1] for name in _FIT_KEY_COLUMNS}, **fit})
