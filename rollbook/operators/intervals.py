"""A binned range join that Spark can execute as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.pairs import many_to_many


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    point: Column,
    bounds: tuple[Column, Column],
    bin_width: int,
    large: DataFrame | None = None,
) -> DataFrame:
    """Join points to intervals on ``join_keys`` where the integer ``point`` is in ``[start, end)``.

    Each interval is exploded into every bin it overlaps and each point is assigned to one bin, so a
    match is produced exactly once and only nearby rows are compared. Choose a ``bin_width`` close to
    the typical interval length. Apart from the join keys, the two sides must not share column names.
    ``large`` identifies the skewed groups to spread across tasks, as in ``many_to_many``.
    """
    start, end = bounds
    overlapping_bins = F.sequence(
        F.floor(start / bin_width), F.floor((end - 1) / bin_width)
    )
    candidates = many_to_many(
        intervals.where(start < end).withColumn("_bin", F.explode(overlapping_bins)),
        points.withColumn("_bin", F.floor(point / bin_width)),
        [*join_keys, "_bin"],
        large,
    )
    return candidates.where((start <= point) & (point < end)).drop("_bin")
