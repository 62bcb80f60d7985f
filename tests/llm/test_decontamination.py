"""Benchmark contamination tests using injected items and a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_matches,
    flag_contamination,
    drop_contaminated,
)
from rollbook.llm.texts import TextBuffer
from rollbook.llm.window_index import MatchRule, WordHashes, compute_blocking_keys
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_blocking_keys_match_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < 0.08 * rng.random((4000, 1)) * 3).view(
        np.uint64
    )
    queries = rng.choice(indexed, 4000) ^ noise
    query_keys, index_keys = (
        compute_blocking_keys(np.ones_like(x), x, radius) for x in (queries, indexed)
    )
    matched = (query_keys[:, None] == index_keys).any(axis=2)
    assert (
        matched[np.bitwise_count(queries[:, None] ^ indexed) <= radius].all()
        and matched.mean() < 0.15
    )


@pytest.mark.parametrize("size", [1, 6, 255, 256, 700])
def test_sliding_fingerprints_match_per_window_majority_vote(size, monkeypatch):
    monkeypatch.setattr("rollbook.llm.window_index._MAX_WORD_VOTES", size)
    hashes = np.random.default_rng(1).integers(0, 2**64, 900, np.uint64)
    starts = [0, 1, 150, 900 - size]
    fingerprints = dict(
        zip(starts, WordHashes(hashes).fingerprints(np.array(starts), size))
    )
    for start in starts:
        votes = [
            int((hashes[start : start + size] >> bit & 1).sum()) for bit in range(64)
        ]
        assert fingerprints[start] == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > size
        )


def test_flags_verbatim_and_lightly_edited_items(spark):
    items = {size: generate_text(size, size) for size in (5, 14, 60, 400)}
    edited = items[60].split()
    edited[30] = "changed"
    rows = [
        (
            1,
            f"{generate_text(101, 9000)} {items[14]} {generate_text(102, 30)} {items[400]}",
        ),
        (2, items[5]),
        (3, f"“{items[14].upper().replace(' ', ' - ')}”"),
        (4, f"{generate_text(103, 40)} {' '.join(edited)}"),
        (5, f"{generate_text(104, 40)} {items[60][: len(items[60]) // 2]}"),
        (6, generate_text(105, 500)),
    ]
    result = sorted(
        flag_contamination(
            documents(spark, rows), benchmark(spark, items.items())
        ).collect()
    )
    assert [row.item_ids for row in result] == [[14, 400], [5], [14], [60], [], []]
    assert [row.similarity for row in result] == pytest.approx([1, 1, 1, 51 / 56, 0, 0])


def test_truncated_items_match_when_overlap_meets_threshold(spark):
    items = {size: generate_text(size, size).split() for size in range(5, 90)}
    parts = [
        (size, part)
        for size, words in items.items()
        for length in range(size * 3 // 4, size)
        for part in (words[:length], words[-length:])
    ]
    docs_df = documents(
        spark, [(i, " ".join(part)) for i, (_, part) in enumerate(parts)]
    )
    items_df = benchmark(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    expected = {
        (i, size)
        for i, (size, part) in enumerate(parts)
        if 5 * (len(part) - 4) >= 4 * (size - 4)
    }
    assert (
        set(
            find_benchmark_matches(docs_df, items_df)
            .select("doc_key", "item_id")
            .collect()
        )
        == expected
    )


def test_shared_template_is_downweighted_regardless_of_filter_size(spark):
    template = generate_text(1, 50)
    items_df = benchmark(
        spark, [(i, f"{template} {generate_text(i, 6)}") for i in range(10, 15)]
    )
    docs_df = documents(
        spark,
        [
            (1, f"{template} {generate_text(99, 6)}"),
            (2, f"{template} {generate_text(12, 6)}"),
        ],
    )
    for filter_bytes in (1, 10_000):
        matches = find_benchmark_matches(
            docs_df, items_df, MatchRule(), filter_bytes
        ).collect()
        assert [(row.doc_key, row.item_id) for row in matches] == [(2, 12)]


def test_unspaced_scripts_are_tokenized_by_character():
    texts = TextBuffer(pa.array(["ab漢字c，d？é ไทย😀x", "한국어 の"]))
    terms = [texts.raw[start:end].decode() for start, end in zip(*texts.terms())]
    assert terms == "ab 漢 字 c d é ไ ท ย 😀 x 한국어 の".split()


def test_matches_short_unspaced_and_long_items(spark):
    items = {
        1: "Who wrote Finnegans Wake?",
        2: "下列哪一项是光合作用的产物？",
        3: generate_text(3, 1000),
    }
    rows = [(item_id, item) for item_id, item in items.items()]
    rows += [
        (10 + item_id, f"{generate_text(item_id, 20)} 问{item}答")
        for item_id, item in items.items()
    ]
    rows += [(20, "Who wrote Finnegans"), (21, "下列哪一项是呼吸作用的产物？")]
    matches_df = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items.items())
    )
    expected = [
        (offset + item_id, item_id, 1.0) for offset in (0, 10) for item_id in items
    ]
    assert sorted(matches_df.drop("text_hash").collect()) == expected


def brute_force_matches(rows, items):
    """Return the weighted similarity of each (doc_id, item_id) pair scoring at least 0.8."""

    def get_shingles(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(5))))

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items}
    counts = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )
    totals = {
        item_id: sum(1 / counts[s] for s in shingles)
        for item_id, shingles in shingles_by_item.items()
    }
    similarities = {
        (doc_id, item_id): sum(1 / counts[s] for s in shingles & doc_shingles)
        / totals[item_id]
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in rows
        )
        for item_id, shingles in shingles_by_item.items()
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8 - 1e-9}


def test_recall_is_high_against_brute_force(spark):
    rng = random.Random(1)
    template = generate_text(0, 60).split()

    def replace_random_words(words):
        positions = rng.sample(range(len(words)), max((len(words) - 4) // 25, 1))
        return words, [
            "other" if i in positions else word for i, word in enumerate(words)
        ]

    def replace_random_span(words):
        start = rng.randrange(len(words))
        return (
            words,
            words[:start]
            + ["so"] * rng.randrange(40)
            + words[start + len(words) // 12 :],
        )

    mutations = [
        replace_random_words,
        replace_random_span,
        lambda words: (template + words[:25], words[:25]),
        lambda words: (words[:40] + template + words[40:], words),
    ]
    items, rows = [], []
    for i in range(400):
        item, injected = mutations[i % 4](
            generate_text(i + 1, rng.choice([30, 60, 90, 150, 400])).split()
        )
        items.append((i, " ".join(item)))
        rows.append(
            (
                i,
                f"{generate_text(1000 + i, 30)} {' '.join(injected)} {generate_text(2000 + i, 9)}",
            )
        )
    expected = brute_force_matches(rows, items)
    matches = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    actual = {(row.doc_key, row.item_id): row.similarity for row in matches}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    injected, detected = (
        Counter(doc_id % 4 for doc_id, _ in pairs) for pairs in (expected, actual)
    )
    assert min(injected.values()) > 50 and detected[0] >= 0.9 * injected[0]
    assert [detected[kind] for kind in (1, 2, 3)] == [
        injected[kind] for kind in (1, 2, 3)
    ]


def test_matches_fragmented_items_with_no_intact_window(spark):
    rng = random.Random(2)
    template = generate_text(0, 30).split()
    items = []
    rows = []
    for i in range(120):
        words = (
            template * (i % 2)
            + generate_text(i + 1, rng.choice([6, 12, 40, 150])).split()
        )
        step = rng.choice([1, 2, 4])
        fragments = [
            " ".join(words[n : n + step + 4]) for n in range(0, len(words) - 4, step)
        ]
        sampled = rng.sample(
            fragments, round(len(fragments) * rng.choice([0.75, 0.8, 0.85, 1]))
        )
        items.append((i, " ".join(words)))
        rows.append((i, f" {generate_text(1000 + i, 12)} ".join(sampled)))
    expected = brute_force_matches(rows, items)
    matches = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    actual = {(row.doc_key, row.item_id): row.similarity for row in matches}
    assert actual == pytest.approx(expected) and 60 < len(expected) < 120


def test_empty_benchmark_keeps_long_documents(spark):
    assert drop_contaminated(
        documents(spark, [(1, generate_text(1, 90))]), benchmark(spark, [])
    ).count()


def test_sample_data_flags_exactly_the_verbatim_items(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    paths = sample_dir / "documents.parquet", sample_dir / "benchmark.parquet"
    docs, items = (
        {
            key: " ".join(text.split())
            for key, text, *_ in zip(*arrow_table.to_pydict().values())
        }
        for arrow_table in map(pq.read_table, paths)
    )
    expected = {
        key: [item_id for item_id, item in items.items() if item in text]
        for key, text in docs.items()
    }
    result = benchmark_contamination(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.item_ids for row in result} == expected and any(
        expected.values()
    )


def test_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rows = [
        (1, None),
        (2, ""),
        (3, "één"),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (None, generate_text(6, 80)),
    ]
    items_df = with_clashing_columns(benchmark(spark, rows))
    result = flag_contamination(docs_df, items_df).orderBy("doc_id").collect()
    assert len(result) == len(make_edge_case_rows())
    flagged = [(row.doc_id, row.item_ids) for row in result if row.contaminated]
    assert flagged == [(None, []), (-9, [3]), (4, [4]), (4, [4])]
    clean_df = drop_contaminated(docs_df, items_df)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(make_edge_case_rows()) - 4
    )


def test_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))])
        ).collect()
        == []
    )
    result = flag_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect()
    assert result == [(1, False, [], 0.0)]
