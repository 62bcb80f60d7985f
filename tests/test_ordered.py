"""Tests that row numbers, running totals and IDs match a plain sort, however groups are split."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.operators import ordered
from rollbook.operators.skew import GROUP_ROWS_COLUMN
from rollbook.operators.strings import concat_in_id_order
from rollbook.sources.tables import create_summary_df
from tests.datasets import collect_sorted

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice([1, 1, None, None, _rng.randrange(40)]),
        _rng.choice([None, 1, 2]),
        n * 977,
    )
    for n in _rng.sample(range(-500, 500), 300)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[1] is None, row[1], row[2]))
ORDER_COLUMNS = ("day", "id")


@pytest.fixture
def rows(spark):
    return create_summary_df(spark, ROWS, "key bigint, day int, id bigint").repartition(
        5
    )


def test_running_total_with_skewed_and_null_keys(rows, either_size):
    totals, expected = Counter(), {}
    for key, _, row_id in SORTED_ROWS:
        totals[key] += row_id
        expected[row_id] = totals[key]
    result_df = ordered.add_running_total(
        rows, ["key"], ordered.nulls_last(*ORDER_COLUMNS), F.col("id"), "total"
    )
    assert result_df.columns == ["key", "day", "id", "total"]
    assert collect_sorted(result_df, "id", "total") == sorted(expected.items())


def test_row_number_descending_with_group_sizes_from_another_table(rows, either_size):
    dated_rows = [row for row in ROWS if row[1]]
    result_df = ordered.add_row_number(
        rows.where("day > 0"), ["key"], [F.desc("id")], "n", sized_by=rows
    )
    assert collect_sorted(result_df, "id", "n") == sorted(
        (row_id, sum(other[0] == key and other[2] >= row_id for other in dated_rows))
        for key, _, row_id in dated_rows
    )


def test_row_number_preserves_input_columns(rows, as_if_huge):
    input_df = rows.withColumn(GROUP_ROWS_COLUMN, F.lit("mine"))
    result_df = ordered.add_row_number(input_df, ["key"], ["id"], "n")
    assert collect_sorted(result_df.drop("n")) == collect_sorted(input_df)


def test_previous_value_across_slice_boundaries(rows, either_size):
    last_id_by_key, expected = {}, []
    for key, _, row_id in sorted(ROWS, key=lambda row: row[2]):
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    result_df = ordered.add_previous_value(rows, ["key"], "id", "before")
    assert collect_sorted(result_df, "id", "before") == expected


@pytest.mark.parametrize("early_limit", [1000, 2])
def test_top_n_below_and_above_window_group_limit_threshold(
    rows, as_if_huge, configure, early_limit
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_limit})
    rank_by_key, expected = Counter(), []
    for key, _, row_id in SORTED_ROWS:
        rank_by_key[key] += 1
        if rank_by_key[key] <= 20:
            expected.append((row_id, rank_by_key[key]))
    result_df = ordered.top_n_per_group(
        rows, ["key"], ordered.nulls_last(*ORDER_COLUMNS), 20, "place"
    )
    assert collect_sorted(result_df, "id", "place") == sorted(expected)


def test_assigned_ids_are_consecutive(rows, either_size):
    result_df = ordered.assign_ids(
        rows, "new_id", ordered.nulls_last(*ORDER_COLUMNS), -7, at_most=len(ROWS)
    )
    assert collect_sorted(result_df, "new_id", "id") == list(
        enumerate([row[2] for row in SORTED_ROWS], -7)
    )


def test_id_generation_with_empty_input(rows):
    assert ordered.assign_ids(rows.where("false"), "new_id", ["id"]).collect() == []
    assert ordered.next_id(rows.where("false"), "id") == 1


def test_concat_preserves_order_across_id_ranges(rows):
    texts_by_key = defaultdict(list)
    for key, day, row_id in sorted(ROWS, key=lambda row: row[2]):
        texts_by_key[key].append({None: None, 1: "", 2: str(row_id)}[day])
    input_df = rows.withColumn(
        "text", F.expr("CASE day WHEN 1 THEN '' WHEN 2 THEN string(id) END")
    )
    result_rows = concat_in_id_order(
        input_df, "key", "id", "text", ", ", "list"
    ).collect()
    assert len(result_rows) == len(texts_by_key)
    for key, count, concatenated in result_rows:
        non_null_texts = [text for text in texts_by_key[key] if text is not None]
        assert (count, concatenated) == (
            len(texts_by_key[key]),
            ", ".join(non_null_texts) if non_null_texts else None,
        )
