"""k-anonymity by suppressing quasi-identifiers in a fixed order (Sweeney, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize


def suppress_quasi_identifiers(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    suppression_order: Sequence[str],
    k: int,
) -> DataFrame:
    """Anonymize ``df`` so that at least ``k`` rows share each combination of quasi-identifiers.

    Expects one row per person. Each column in ``suppression_order`` is set to null, in turn, in
    groups that are still too small, using null-safe equality. Rows whose group remains too small
    are dropped. Groups are computed from counts per combination, so the input is aggregated once
    and joined once.
    """

    def add_group_size(groups: DataFrame) -> DataFrame:
        groups = materialize(groups)
        sizes = groups.groupBy("_shown").agg(F.sum("count").alias("_size"))
        return skew_safe_join(groups, sizes, "_shown")

    groups = (
        df.groupBy(*quasi_identifiers)
        .count()
        .withColumn("_shown", F.struct(*quasi_identifiers))
    )
    is_k_anonymous = F.col("_size") >= k
    for column in suppression_order:
        masked_values = F.col("_shown").withField(
            column, F.when(is_k_anonymous, F.col("_shown")[column])
        )
        groups = (
            add_group_size(groups).withColumn("_shown", masked_values).drop("_size")
        )
    anonymous_groups = (
        add_group_size(groups)
        .where(is_k_anonymous)
        .select(*quasi_identifiers, "_shown")
    )
    retained = skew_safe_join(df, anonymous_groups, quasi_identifiers, match_nulls=True)
    return retained.withColumns(
        {column: F.col("_shown")[column] for column in quasi_identifiers}
    ).drop("_shown")
