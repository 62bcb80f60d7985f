"""Tests for text statistics against a Python reference and robust fits with injected outliers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.corpus import read_table
from rollbook.llm.quality import FEATURES, evaluate_quality, quality_outliers
from rollbook.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_cohorts,
)
from rollbook.llm.text_statistics import compute_text_statistics
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def base_statistics(text):
    words = text.encode().split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_chars = len(b"".join(words).decode())
    return len(words), n_chars, n_symbols, len(lines) - len(set(lines)), len(repeated)


_TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "b ", "a\n", "\n", "\r", "\xa0", "é#", "\0", "a-rather-long-word "]
)


@given(st.lists(st.lists(_TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1))
def test_text_statistics_match_reference(texts):
    columns = list(compute_text_statistics(pa.array(texts)).values())
    assert list(zip(*columns[:5])) == list(map(base_statistics, texts))


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([1, 2], covariance, 4000)
    vectors = np.vstack([inliers, rng.normal([4, -3], 0.3, (1000, 2))])
    rows = [
        (cohort, (vector + cohort).tolist()) for cohort in (0, 50) for vector in vectors
    ]
    points_df = table(spark, rows, "cohort bigint, vector array<double>")
    fits = fit_cohorts(points_df, [0.01, 0.01], 0.75).collect()
    assert len(fits) == 2
    for fit in fits:
        whitening = np.reshape(fit.whitening, (2, 2))
        assert np.array(fit.center) - fit.cohort == pytest.approx([1, 2], abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.1
        )


def test_outliers_are_detected_per_source(spark):
    def generate_markup(seed):
        return generate_text(seed, 80).replace(" ", " <*> ")

    rows = [(i, generate_text(i, 80), "en", "books") for i in range(150)]
    rows += [(i, generate_markup(i), "de", "code") for i in range(150, 210)]
    rows += [
        (-1, generate_markup(1), "en", "books"),
        (-2, generate_text(2, 80), "de", "code"),
    ]
    rows += [
        (-3, generate_markup(3), "en", "rare"),
        (300, generate_markup(4), "de", "rare"),
    ]
    result = evaluate_quality(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in result if not row.kept) == [-3, -2, -1]


def generate_styled_text(seed, capital_ratio, period_ratio):
    """Return 300 synthetic words, with the given fractions capitalized and ending in a period."""
    words = generate_text(seed, 300).replace(",", "").replace(".", "").split()
    words = [
        word.title() if i < 300 * capital_ratio else word
        for i, word in enumerate(words)
    ]
    return " ".join(
        word + "." * (i < 300 * period_ratio) for i, word in enumerate(words)
    )


def compute_feature_vectors(texts):
    stats = {
        name: np.array(column)
        for name, column in compute_text_statistics(pa.array(texts)).items()
    }
    char_smoothing = {
        "n_capitals": 0.03,
        "n_punctuation": 0.02,
        "n_symbols": 0.01,
        "n_digits": 0.08,
    }
    char_ratios = [
        stats[name] / stats["word_chars"] + eps for name, eps in char_smoothing.items()
    ]
    word_smoothing = {"n_repeat_words": 0.12, "n_dup_line_words": 0.1}
    repeat_ratios = [
        stats[name] / stats["n_words"] + eps for name, eps in word_smoothing.items()
    ]
    return np.log(
        [stats["word_chars"] / stats["n_words"], *char_ratios, *repeat_ratios]
    ).T


def reference_distances(vectors):
    """Return Mahalanobis distances from a reweighted minimum covariance determinant (MCD) fit.

    Runs concentration steps (C-steps) from random starts and reweights the best fit.
    """
    scales = np.outer(*[list(FEATURES.values())] * 2)

    def fit(rows, coverage):
        consistency_factor = coverage / chi_square_cdf(
            chi_square_quantile(coverage, 7), 9
        )
        eigvals, eigvecs = np.linalg.eigh(
            consistency_factor * np.cov(rows.T, bias=True) / scales
        )
        covariance = eigvecs @ np.diag(np.maximum(eigvals, 1)) @ eigvecs.T * scales
        centered = vectors - rows.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return np.linalg.det(covariance), sq_distances

    def run_c_steps(seed):
        estimate = fit(np.random.default_rng(seed).choice(vectors, 20), 0.75)
        for _ in range(15):
            estimate = fit(
                vectors[np.argsort(estimate[1])[: len(vectors) * 3 // 4]], 0.75
            )
        return estimate

    _, sq_distances = min(map(run_c_steps, range(5)), key=lambda estimate: estimate[0])
    return fit(vectors[sq_distances <= chi_square_quantile(0.975, 7)], 0.975)[1] ** 0.5


def test_quality_matches_reference_fit_and_detects_correlation_outliers(spark):
    ratios = [random.Random(seed).uniform(0.05, 0.6) for seed in range(396)]
    texts = [generate_styled_text(1000, 0.1, 0.5), generate_styled_text(1001, 0.5, 0.1)]
    texts += [
        generate_styled_text(seed, 0.3, 0.3).replace("a", "#") for seed in (1002, 1003)
    ]
    texts += [
        generate_styled_text(seed, ratio, ratio) for seed, ratio in enumerate(ratios)
    ]
    vectors = compute_feature_vectors(texts)
    assert (
        (vectors[4:].min(axis=0) <= vectors[:2]) & (vectors[:2] <= vectors[4:].max(0))
    ).all()
    result = sorted(evaluate_quality(documents(spark, enumerate(texts))).collect())
    expected = reference_distances(vectors)
    assert [row.distance for row in result] == pytest.approx(expected, rel=0.05)
    assert (
        [row.kept for row in result]
        == list(expected <= 9)
        == [False] * 4 + [True] * 396
    )


def test_distance_is_stable_when_one_document_is_added(spark):
    def collect_rejected(n_docs):
        rows = [(0, generate_text(0, 80).replace(" ", " <*> "))]
        rows += [(i, generate_text(i, 80)) for i in range(1, n_docs)]
        return evaluate_quality(documents(spark, rows)).where("NOT kept").collect()

    (before,), (after,) = collect_rejected(49), collect_rejected(50)
    assert before.doc_id == after.doc_id == 0
    assert before.distance == pytest.approx(after.distance, rel=0.1)


def test_keeps_cohort_of_identical_documents(spark):
    result = evaluate_quality(
        documents(spark, [(i, generate_text(1, 80)) for i in range(70)])
    ).collect()
    assert len(result) == 70 and all(row.kept and row.distance < 1e-6 for row in result)


def test_quality_filter_agrees_with_sample_data_labels(spark, sample):
    labelled_df = quality_outliers(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_df.where("NOT base_failed").collect()
    )
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]


def test_edge_case_rows(spark):
    result = evaluate_quality(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    expected = [
        (doc_id, *base_statistics(text or ""))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert Counter(row[:6] for row in result) == Counter(expected)
    assert all(row.kept == (row.n_words >= 50) != row.base_failed for row in result)


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
