"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations, groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.interval_tree import (
    Suffix,
    common_prefix_length,
    scan_repeats,
    scan_window_repeats,
)
from rollbook.llm.repeats import remove_repeats, repeat_groups, suffix_array_dedup
from tests.comparison import get_physical_plan
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.scans import get_metric_per_task, collect_task_metrics


def brute_force(rows, length):
    """Return the removed spans and remaining bytes, keyed by document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        result[doc_id] = ([(run[0], run[-1] + 1) for run in runs], remaining)
    return result


def generate_overlapping_texts(seed, count):
    """Generate rows by concatenating overlapping slices of a few source texts, some periodic."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 60),
        "ab" * 150,
        "é" * 200,
        "".join(rng.choices("ab", k=400)),
    ]

    def random_slice():
        source = rng.choice(sources)
        start = rng.randrange(100)
        return source[start : start + rng.randrange(250)] + rng.choice(["", "x", "yz"])

    return [
        (doc_id, "".join(random_slice() for _ in range(rng.randrange(5))))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 2048), (100, 1), (17, 3)]
)
def test_remove_repeats_matches_brute_force_across_bucket_sizes(
    spark, length, bucket_suffixes
):
    rows = generate_overlapping_texts(length, 80)
    result = remove_repeats(documents(spark, rows), length, bucket_suffixes).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in result
    }
    assert actual == brute_force(rows, length)


def test_sample_data_digests_match_brute_force(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sample_dir = data_dir / "sf0.001"
    columns = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    expected = brute_force(zip(columns["doc_id"], columns["text"]), 100)
    digests_df = suffix_array_dedup(spark, str(sample_dir))
    assert (
        get_physical_plan(digests_df).count("hashpartitioning") == 1
    ), "Only the ranges may be shuffled"
    result = digests_df.collect()
    assert len(result) == len(expected) and any(row.n_spans for row in result)
    for row in result:
        spans, remaining = expected[row.doc_id]
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(spans),
            len(remaining),
        )
        assert row.kept_sha256 == hashlib.sha256(remaining).hexdigest()


def test_all_occurrences_of_a_passage_form_one_group(spark):
    passage = generate_text(1, 150)
    size = len(passage.encode())
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{passage}"),
        (3, passage),
        (4, generate_text(2, 150)),
    ]
    actual = repeat_groups(documents(spark, [*rows, rows[0]])).collect()
    assert len({row.repeat_id for row in actual}) == 1
    assert sorted(row[1:] for row in actual) == [
        (size, 4, 1, 1, True),
        (size, 4, 2, 2, False),
        (size, 4, 2, size + 3, False),
        (size, 4, 3, 0, False),
    ]


def test_nested_repeat_does_not_split_enclosing_repeat(spark):
    first, middle, last = (
        generate_text(seed, n_words) for seed, n_words in enumerate((150, 900, 150))
    )
    rows = [
        (1, f"{first}<{middle}>{last}"),
        (2, f"{first}<{middle}>{last}"),
        (3, middle),
    ]
    sizes = [len(text.encode()) for text in (middle, rows[0][1])]
    actual = repeat_groups(documents(spark, rows)).select("length", "doc_id").collect()
    assert sorted(actual) == [(sizes[0], n) for n in (1, 2, 3)] + [
        (sizes[1], n) for n in (1, 2)
    ]


def extend_occurrences(texts, occurrences, length):
    """Extend the occurrences in both directions, one byte at a time, while they all match."""

    def all_match(offset):
        values = {
            texts[doc_id][pos + offset :][:1] if pos + offset >= 0 else b""
            for doc_id, pos in occurrences
        }
        return len(values) == 1 and b"" not in values

    left_len = 0
    while all_match(-left_len - 1):
        left_len += 1
    while all_match(length):
        length += 1
    return left_len + length, *((doc_id, pos - left_len) for doc_id, pos in occurrences)


def generate_near_duplicates(count):
    """Return copies of one text with up to two words changed, plus a Thue-Morse string."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        words = generate_text(3, 60).split()
        for i in rng.sample(range(len(words)), rng.randrange(3)):
            words[i] = rng.choice(["other", "else"])
        rows.append((doc_id, " ".join(words)))
    return [*rows, (count, "".join("ab"[i.bit_count() % 2] for i in range(512)))]


@pytest.mark.parametrize(
    ("rows", "bucket_suffixes"),
    [(generate_overlapping_texts(5, 14), 8), (generate_near_duplicates(30), 2048)],
)
def test_groups_match_brute_force_and_cover_removed_spans(spark, rows, bucket_suffixes):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    removed = defaultdict(set)
    actual = []
    for row in repeat_groups(documents(spark, rows), 40, bucket_suffixes).collect():
        groups[row.repeat_id].append(row)
        if not row.is_first:
            removed[row.doc_id].update(range(row.start, row.start + row.length))
    for first, *rest in groups.values():
        substring = texts[first.doc_id][first.start : first.start + first.length]
        occurrences = [
            (doc_id, start)
            for doc_id, text in texts.items()
            if substring in text
            for start in range(len(text))
            if text.startswith(substring, start)
        ]
        assert sorted((row.doc_id, row.start) for row in [first, *rest]) == occurrences
        assert extend_occurrences(texts, occurrences, first.length) == (
            first.length,
            *occurrences,
        )
        assert first.n_occurrences == len(occurrences)
        actual.append((first.length, *occurrences))
    windows = defaultdict(list)
    for doc_id, text in texts.items():
        for start in range(len(text) - 39):
            windows[text[start : start + 40]].append((doc_id, start))
    expected = {
        extend_occurrences(texts, positions, 40)
        for positions in windows.values()
        if len(positions) > 1
    }
    assert sorted(actual) == sorted(expected)
    for doc_id, (spans, _) in brute_force(rows, 40).items():
        assert removed[doc_id] == {
            pos for start, end in spans for pos in range(start, end)
        }


_SHORT_BYTES = st.text("ab", max_size=4).map(str.encode)


@given(
    st.dictionaries(
        st.tuples(_SHORT_BYTES, _SHORT_BYTES), st.integers(1, 2), min_size=1
    ),
    st.integers(1, 5),
)
def test_scan_finds_each_maximal_repeat_once(contexts, min_length):
    suffixes = sorted(Suffix(*context, copies) for context, copies in contexts.items())
    expanded_suffixes = [suffix for suffix in suffixes for _ in range(suffix.copies)]
    expected = set()
    for first, second in combinations(expanded_suffixes, 2):
        left = first.left[: common_prefix_length(first.left, second.left)]
        right = first.right[: common_prefix_length(first.right, second.right)]
        members = [
            i
            for i, suffix in enumerate(suffixes)
            if suffix.left.startswith(left) and suffix.right.startswith(right)
        ]
        if len(left + right) >= min_length:
            expected.add((len(left), len(right), tuple(members)))
    actual = [
        (n_left, n_right, tuple(sorted(members)))
        for n_left, n_right, members in scan_repeats(suffixes, min_length)
    ]
    assert sorted(actual) == sorted(expected)


@given(
    st.dictionaries(
        st.tuples(_SHORT_BYTES, _SHORT_BYTES), st.integers(1, 2), min_size=1
    ),
    st.integers(1, 5),
)
def test_window_scan_finds_maximal_repeat_for_each_repeated_window(
    contexts, window_size
):
    suffixes = sorted(Suffix(*context, copies) for context, copies in contexts.items())
    members_by_window = defaultdict(set)
    for i, (right, left, _) in enumerate(suffixes):
        for split in range(
            max(window_size - len(right), 0), min(len(left), window_size) + 1
        ):
            members_by_window[left[:split], right[: window_size - split]].add(i)
    maximal = scan_repeats(suffixes, window_size)
    expected = [
        (n_left, n_right, sorted(members))
        for n_left, n_right, members in maximal
        if set(members) in members_by_window.values()
    ]
    actual = [
        (n_left, n_right, sorted(members))
        for n_left, n_right, members in scan_window_repeats(suffixes, window_size)
    ]
    assert sorted(actual) == sorted(expected)


def test_remove_repeats_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, generate_text(4, 80))]
    result = remove_repeats(with_clashing_columns(documents(spark, rows))).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.kept for row in result if row.n_removed} == {
        8: b"x",
        None: b"",
    }
    assert [row[1:] for row in result if row.doc_id == 1] == [(0, 0, [], b"")]


def test_repeat_groups_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, generate_text(4, 80))]
    groups_df = repeat_groups(with_clashing_columns(documents(spark, rows)))
    size = len(generate_text(4, 80).encode())
    assert set(groups_df.groupBy("length", "doc_id", "is_first").count().collect()) == {
        (size, 4, True, 1),
        (size, None, False, 1),
        (100, 8, True, 1),
        (100, 8, False, 299_900),
    }


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert repeat_groups(documents(spark, [])).collect() == []


def test_repeat_groups_compresses_intermediate_tables(spark, tmp_path):
    docs_df = documents(
        spark,
        [(i, f"{generate_text(i, 3000)} {generate_text(0, 40)}") for i in range(1, 80)],
    )

    def measure_bytes_written(job, name):
        tasks = collect_task_metrics(spark, tmp_path / name, lambda: job(docs_df))
        return sum(get_metric_per_task(tasks, "Bytes Written"))

    assert measure_bytes_written(repeat_groups, "small") < 0.85 * measure_bytes_written(
        repeat_groups.__wrapped__, "usual"
    )
