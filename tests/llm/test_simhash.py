"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from rollbook.llm.bit_slices import find_pairs_within_radius
from rollbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash_dedup,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2 and components[
            left
        ] != components[right]:
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    flipped_bits = [
        rng.sample(range(64), rng.randrange(radius + 3)) for _ in range(300)
    ]
    values = [center ^ sum(1 << bit for bit in bits) for bits in flipped_bits]
    ends = [1] + [64] * 63 + [70] * 6 + [300] * 230
    batches = find_pairs_within_radius(
        np.array(values, np.uint64), np.array(ends), radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (left, right)
        for left, right in combinations(range(300), 2)
        if right < ends[left] and (values[left] ^ values[right]).bit_count() <= radius
    ]


@pytest.mark.parametrize("tile_size", [3, 1000])
def test_transitive_groups_match_brute_force_across_tile_sizes(spark, tile_size):
    rng = random.Random(2)
    words = generate_text(1, 900).split()
    rows = [(-1, "One TWO"), (-2, "one  two")]
    for doc_id in rng.sample(range(1000), 90):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    result = find_near_duplicate_groups(
        documents(spark, rows), tile_size=tile_size
    ).collect()
    actual = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in result}
    assert actual == brute_force(rows)
    assert (
        2
        < len({row.component_id for row in result})
        < len({row.fingerprint for row in result})
    )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    columns = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    expected = brute_force(zip(columns["doc_id"], columns["text"]))
    assert sorted(simhash_dedup(spark, str(sample_dir)).collect()) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, (value, component_id) in sorted(expected.items())
    ]


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    groups = find_near_duplicate_groups(docs_df).collect()
    assert len(groups) == len(make_edge_case_rows())
    assert [row.component_id for row in groups if row.fingerprint == 0] == [1] * 4
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, -9, 1, 4, 5, 5, 7, 8]


def test_keeps_one_row_per_group_with_or_without_duplicate_rows(spark):
    rows = [
        (3, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (4, generate_text(2, 50)),
    ]
    for copies in (1, 3):
        result = drop_near_duplicates(documents(spark, rows * copies)).collect()
        assert sorted(row.doc_id for row in result) == [2, 4]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
