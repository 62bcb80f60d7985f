"""Test importance resampling against a reference implementation, and matrix CRC32 against zlib."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from rollbook.llm.crc_matrices import batch_crc32
from rollbook.llm.resampling import (
    SamplingConfig,
    Features,
    sample_documents,
    hash_features,
    importance_sample,
    resample,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def make_target_df(spark, texts):
    return table(spark, [(text,) for text in texts], "text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, features):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + size])) % features.buckets
        for size in range(1, features.max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def reference_resample(
    rows, target_texts, features=Features(), config=SamplingConfig()
):
    source_counts, target_counts = (
        Counter(bucket for text in texts for bucket in hash_ngrams(text, features))
        for texts in ([row[1] for row in rows], target_texts)
    )

    def log_ratio(bucket):
        numerator = (target_counts[bucket] + 1) * (
            source_counts.total() + features.buckets
        )
        denominator = (source_counts[bucket] + 1) * (
            target_counts.total() + features.buckets
        )
        return math.floor(1000 * math.log(numerator / denominator))

    log_ratios = {bucket: log_ratio(bucket) for bucket in source_counts}
    scored = []
    for doc_id, text, *_ in rows:
        buckets = hash_ngrams(text, features)
        hash_key = "" if doc_id is None else doc_id
        uniform = (
            int(sha256(f"{config.seed}:{hash_key}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append([doc_id, len(buckets), weight, score, None])
    eligible = [
        record
        for record, row in zip(scored, rows)
        if len(tokenize_words(row[1])) >= config.min_words
    ]
    eligible.sort(key=lambda record: (-record[3], record[0] is None, record[0] or 0))
    for rank, record in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        record[4] = rank
    return Counter(map(tuple, scored))


def collect_resampled(*args):
    return Counter(map(tuple, resample(*args).select(*RESULT_COLUMNS).collect()))


@given(
    st.lists(st.binary(max_size=6) | st.binary(min_size=60, max_size=300)),
    st.integers(0, 2),
)
def test_batch_crc32_matches_zlib(strings, offset):
    actual = batch_crc32(pa.array(strings, pa.large_binary())[offset:])
    assert actual.tolist() == list(map(zlib.crc32, strings[offset:]))


def test_batch_crc32_matches_zlib_on_long_strings():
    strings = list(map(random.Random(1).randbytes, [64, 65, 128, 10**6] * 2))
    assert batch_crc32(pa.array(strings)).tolist() == list(map(zlib.crc32, strings))


@given(
    st.lists(st.text("aZ09 _@[`{\n\0\x7fÉ漢\xa0", max_size=12), min_size=1),
    st.integers(1, 4),
)
def test_hash_features_matches_regex_reference(texts, max_words):
    features = Features(max_words, 97)
    buckets, doc_indices, word_counts = hash_features(pa.array(texts), features)
    assert word_counts.tolist() == [len(tokenize_words(text)) for text in texts]
    for i, text in enumerate(texts):
        assert buckets[doc_indices == i].tolist() == hash_ngrams(text, features)


def test_ngram_resampling_matches_reference(spark, either_size):
    rows = [(i, generate_text(i, i % 40)) for i in range(200)]
    target_texts = [generate_text(7, 300), generate_text(39, 39)]
    configs = Features(max_words=3, buckets=512), SamplingConfig(
        percent=25, min_words=10, seed=7
    )
    actual = collect_resampled(
        documents(spark, rows), make_target_df(spark, target_texts), *configs
    )
    assert actual == reference_resample(rows, target_texts, *configs)


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(i, "same") for i in range(500)]
    configs = (Features(), SamplingConfig(100, min_words=1))
    expected = reference_resample(rows, ["same"], *configs)
    assert len({row[3] for row in expected}) < len(rows)
    assert (
        collect_resampled(
            documents(spark, rows), make_target_df(spark, ["same"]), *configs
        )
        == expected
    )


def test_sampling_prefers_documents_similar_to_target(spark):
    def make_target_text(seed):
        return generate_text(seed, 60).replace("a", "y").replace("o", "q")

    docs_df = documents(
        spark,
        [
            (i, generate_text(i, 60) if i % 10 else make_target_text(i))
            for i in range(300)
        ],
    )
    docs_df = with_clashing_columns(docs_df)
    target_df = make_target_df(spark, map(make_target_text, range(900, 1200)))
    sampled_df = sample_documents(docs_df, target_df)
    assert sampled_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 300, 10))


def test_handles_edge_case_rows(spark):
    target_texts = [None, "", generate_text(4, 80), generate_text(4, 80)]
    configs = (Features(), SamplingConfig(percent=90))
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", "1 AS rank"
    )
    actual = collect_resampled(
        docs_df, with_clashing_columns(make_target_df(spark, target_texts)), *configs
    )
    assert actual == reference_resample(make_edge_case_rows(), target_texts, *configs)


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert not collect_resampled(documents(spark, []), make_target_df(spark, ["a"]))
    assert collect_resampled(
        documents(spark, rows), make_target_df(spark, [])
    ) == reference_resample(rows, [])


def test_rejects_invalid_config():
    for make_config in (
        lambda: Features(max_words=0),
        lambda: Features(buckets=0),
        lambda: SamplingConfig(101),
    ):
        with pytest.raises(ValueError):
            make_config()
