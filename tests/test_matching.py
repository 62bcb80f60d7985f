"""Tests that similarity joins and frequent itemsets match brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest

from rollbook.operators.itemsets import frequent_itemsets
from rollbook.operators.similarity import find_one_edit_pairs, find_similar_sets
from rollbook.sources.tables import create_summary_df
from tests.datasets import collect_sorted


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 2), 6), (Fraction(3, 10), 2)]
)
def test_jaccard_similarity_join_matches_brute_force(
    spark, either_size, threshold, min_shared
):
    rng = random.Random(7)
    sets = [{0, *rng.sample(range(22), rng.randrange(1, 19))} for _ in range(60)]
    sets += sets[:5]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(min_shared, threshold * len(x | y))
    ]
    items_df = create_summary_df(spark, rows + rows[:50], "owner bigint, item bigint")
    assert (
        collect_sorted(find_similar_sets(items_df, threshold, min_shared)) == expected
    )


def test_one_edit_pairs_compare_code_points_and_exclude_transpositions(spark):
    words = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("ab😀", repeat=length)
    ]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = [(text_id, 1, word) for text_id, word in enumerate(words)] + [(999, 2, "ab")]
    texts_df = create_summary_df(spark, rows, "text_id bigint, key int, text string")
    pairs_df = find_one_edit_pairs(texts_df, ["key"])
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(words), 2)
        if is_one_edit_apart(x, y)
    ]


def test_frequent_itemsets_with_dense_baskets(spark, either_size):
    rng = random.Random(9)
    baskets = [
        (rng.randrange(2), rng.sample(range(9), rng.randrange(1, 6))) for _ in range(50)
    ]
    baskets += [
        (0, [*rng.sample(range(9), 5), *range(20 * n, 20 * n + 9)]) for n in range(1, 6)
    ]
    baskets += [(1, range(14))]
    support = Counter(
        (zone, subset)
        for zone, items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    rows = [
        (zone, n, item) for n, (zone, items) in enumerate(baskets) for item in items
    ]
    items_df = create_summary_df(
        spark, rows * 2, "zone bigint, basket bigint, item bigint"
    )
    assert collect_sorted(frequent_itemsets(items_df, 4)) == sorted(
        (zone, list(items), count)
        for (zone, items), count in support.items()
        if count >= 4
    )
