"""Exact similarity joins that only compare candidate pairs sharing a signature."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.pairs import (
    item_limit,
    large_groups,
    many_to_many,
    occurring_together,
)
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Find all pairs of sets that meet the Jaccard similarity and overlap thresholds.

    ``members`` must have non-null ``owner`` and ``item`` columns. Returns pairs with
    ``owner_a < owner_b``, their ``shared`` item count and their ``jaccard`` similarity.
    """
    members = materialize(members.distinct())
    large_sets = large_groups(members, ["owner"])
    small_set_members = (
        members
        if large_sets is None
        else skew_safe_join(members, large_sets, "owner", "anti")
    )
    pairs = _overlaps_by_prefix_filter(small_set_members, min_jaccard, min_overlap)
    if large_sets is not None:
        pairs = pairs.unionByName(_overlaps_by_counting(members, min_jaccard))
    numer, denom = min_jaccard.as_integer_ratio()
    return (
        pairs.where(
            f"shared >= greatest({min_overlap}, ceil(sizes * {numer} / {numer + denom}))"
        )
        .selectExpr(
            "owner_a", "owner_b", "shared", "shared / (sizes - shared) AS jaccard"
        )
        .distinct()
    )


def find_one_edit_pairs(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find pairs of texts with the same keys and a Levenshtein distance of one code point.

    ``texts`` must have one row per key and ``text``, with a unique ``text_id``. Returns
    ``text_id_a`` and ``text_id_b``.

    Two texts differ by a substitution if deleting the same position makes them equal, and by an
    insertion if one is a deletion variant of the other. Every candidate pair from the join is
    therefore a match, even for very common names, except for hash collisions, which the final
    filter removes.
    """
    variants = texts.selectExpr(
        "*", "explode(sequence(0, length(text))) AS cut"
    ).selectExpr(
        f"xxhash64({', '.join(keys)}, IF(cut = 0, text, overlay(text, '', cut, 1))) AS variant",
        "cut",
        "text_id",
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and may pick a broadcast.
    left, right = (
        variants.toDF("variant", f"cut_{side}", f"text_id_{side}") for side in "ab"
    )
    candidates = left.join(right.hint("merge"), "variant")
    candidates = candidates.where("IF(cut_a = cut_b, text_id_a < text_id_b, cut_a = 0)")
    pairs = candidates.select("text_id_a", "text_id_b").distinct()
    for side in "ab":
        text_lookup = texts.selectExpr(
            f"text_id AS text_id_{side}",
            f"text AS text_{side}",
            f"struct({', '.join(keys)}) AS key_{side}",
        )
        pairs = skew_safe_join(pairs, text_lookup, f"text_id_{side}")
    verified = pairs.where("key_a = key_b AND levenshtein(text_a, text_b, 1) = 1")
    return verified.select("text_id_a", "text_id_b")


def _overlaps_by_prefix_filter(
    members: DataFrame, min_jaccard: Fraction, min_overlap: int
) -> DataFrame:
    """Compute candidate pair overlaps for sets small enough to collect into an array.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). With items sorted by
    ascending frequency, the first common item of two similar sets must leave enough items in both
    to reach the threshold. An item present in every set sorts last and generates no candidates.
    """
    numer, denom = min_jaccard.as_integer_ratio()
    item_frequencies = members.groupBy("item").agg(F.count("*").alias("owners"))
    sets = materialize(
        skew_safe_join(members, item_frequencies, "item")
        .groupBy("owner")
        .agg(F.expr("sort_array(collect_list(struct(owners, item))).item AS items"))
        .where(F.size("items") >= min_overlap)
    )
    prefixes = (
        sets.selectExpr("*", "size(items) AS n", "posexplode(items) AS (passed, item)")
        .selectExpr("item", "owner", "items", "n", "n - passed AS rest")
        .where(f"rest >= {min_overlap} AND rest * {denom} >= n * {numer}")
    )
    # The smaller set in a pair must share a larger fraction of its items, so its prefix is shorter.
    short_prefixes = prefixes.where(f"rest * {numer + denom} >= 2 * n * {numer}")
    candidates = many_to_many(
        short_prefixes.toDF("item", "owner_x", "items_x", "n_x", "rest_x"),
        prefixes.toDF("item", "owner_y", "items_y", "n_y", "rest_y"),
        ["item"],
        large_groups(short_prefixes, ["item"]),
    )
    return candidates.where(
        f"""(n_x < n_y OR n_x = n_y AND owner_x < owner_y)
            AND least(rest_x, rest_y) * {numer + denom} >= (n_x + n_y) * {numer}"""
    ).selectExpr(
        "least(owner_x, owner_y) AS owner_a",
        "greatest(owner_x, owner_y) AS owner_b",
        "CAST(size(array_intersect(items_x, items_y)) AS BIGINT) AS shared",
        "CAST(n_x + n_y AS BIGINT) AS sizes",
    )


def _overlaps_by_counting(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compute overlaps from co-occurrence counts for sets large enough to match an oversized set."""
    sizes = members.groupBy("owner").agg(F.count("*").alias("n"))
    sizes = materialize(
        sizes.where(F.col("n") >= int(item_limit(members) * min_jaccard))
    )
    candidate_members = skew_safe_join(members, sizes, "owner", "semi")
    cooccurrences = occurring_together(
        candidate_members, ["item"], "owner", large_groups(candidate_members, ["item"])
    )
    pairs = cooccurrences.groupBy("owner_a", "owner_b").agg(
        F.count("*").alias("shared")
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, sizes.toDF(f"owner_{side}", f"n_{side}"), f"owner_{side}"
        )
    return pairs.selectExpr("owner_a", "owner_b", "shared", "n_a + n_b AS sizes")
