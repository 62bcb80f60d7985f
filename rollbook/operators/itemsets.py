"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

MLlib's FP-growth holds every frequent item in memory on a single machine. Here the number of items
grows with the data, so all state is kept in DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.pairs import large_groups, occurring_together
from rollbook.operators.skew import GROUP_ROWS_COLUMN, skew_safe_join, split_hot_groups
from rollbook.sources.scratch import materialize, materialize_counted

_BASKET_KEY = ["zone", "basket"]
_ITEMSET_KEY = ["zone", "stem", "item"]


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the itemsets that occur in at least ``min_support`` baskets of a ``zone``.

    ``basket_items`` has non-null ``zone``, ``basket`` and ``item`` columns. The result lists
    ``items`` in ascending order, with the basket count as ``support``. Internally, an itemset is
    stored as a prefix (``stem``) and its last ``item``, and candidates are generated only from two
    frequent itemsets with the same prefix.
    """
    occurrences = materialize(
        basket_items.distinct().withColumn("stem", F.array().cast("array<bigint>"))
    )
    large = large_groups(occurrences, _BASKET_KEY)
    levels = []
    while True:
        support_counts = occurrences.groupBy(*_ITEMSET_KEY).agg(
            F.count("*").alias("support")
        )
        frequent, frequent_count = materialize_counted(
            support_counts.where(F.col("support") >= min_support)
        )
        levels.append(frequent)
        # Apriori property: a frequent itemset of size n + 1 needs n + 1 frequent subsets of size n.
        if frequent_count <= len(levels):
            break
        candidates = _extend_itemsets(
            skew_safe_join(occurrences, frequent, _ITEMSET_KEY, "semi"),
            large,
            min_support,
        )
        occurrences = materialize(candidates, replacing=occurrences)
    return union_all(levels).selectExpr(
        "zone", "array_append(stem, item) AS items", "support"
    )


def _extend_itemsets(
    occurrences: DataFrame, large: DataFrame | None, min_support: int
) -> DataFrame:
    """Generate each basket's candidate itemsets, one item longer than the current level.

    A zone's ``min_support - 1`` largest baskets cannot make an itemset frequent on their own, so they
    are excluded from candidate generation and only matched against candidates from other baskets.
    """
    keys = [*_BASKET_KEY, "stem"]
    if large is None:
        pairs = occurring_together(occurrences, keys, "item", None)
    else:
        order = [F.desc(GROUP_ROWS_COLUMN), "basket"]
        largest_baskets = top_n_per_group(
            large, ["zone"], order, min_support - 1, "_place"
        ).select(*_BASKET_KEY)
        regular_rows, hot_rows = split_hot_groups(
            occurrences, _BASKET_KEY, largest_baskets
        )
        pairs = materialize(occurring_together(regular_rows, keys, "item", large))
        hot_items_a, hot_items_b = (
            hot_rows.withColumnRenamed("item", f"item_{side}") for side in "ab"
        )
        partial_matches = skew_safe_join(
            pairs.drop("basket").distinct(), hot_items_a, ["zone", "stem", "item_a"]
        )
        pairs = pairs.unionByName(
            skew_safe_join(partial_matches, hot_items_b, [*keys, "item_b"], "semi")
        )
    return pairs.selectExpr(
        *_BASKET_KEY, "array_append(stem, item_a) AS stem", "item_b AS item"
    )
