"""Test the toxicity classifier's gradients, held-out accuracy and thresholds."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import examples
from rollbook.llm.convnet import ConvNet, ConvNetConfig, train
from rollbook.llm.corpus import read_table
from rollbook.llm.toxicity import (
    classify,
    drop_toxic,
    is_held_out,
    language_thresholds,
    toxicity_scores,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

SMALL_DESIGN = ConvNetConfig(table_bits=8)


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def score_texts(model, texts):
    return model.scores(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))


def make_toxic_corpus():
    """Return synthetic documents and labels, using "grawlix" as a placeholder toxic word."""
    ids = range(100, 400)
    rows = [
        (doc_id, generate_text(doc_id, 40) + " Grawlix!" * (doc_id % 4 == 0))
        for doc_id in ids
    ]
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in ids]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = ConvNet(SMALL_DESIGN, 0.3)
    model.embeddings = rng.normal(size=model.embeddings.shape)
    param_names = ("embeddings", "filters", "biases", "output", "intercept")
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(float))
    texts = [rng.integers(0, 2**64, size, np.uint64) for size in (9, 1, 30)]
    labels = np.array([1, 0, 1])
    indices, sparse_grads, dense_grads = model.gradients(texts, labels, np.ones(3))
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, indices, sparse_grads)
    weights = [getattr(model, name) for name in param_names]

    def compute_loss():
        return -np.log(np.abs(1 - labels - score_texts(model, texts))).sum()

    for values, gradient in zip(weights, [embedding_grads, *dense_grads]):
        base_loss = compute_loss()
        values += 1e-4 * gradient
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            np.sum(gradient**2), rel=0.02
        )
        values -= 1e-4 * gradient


def test_scores_match_reference_convolution():
    rng = np.random.default_rng(3)
    model = ConvNet(SMALL_DESIGN, 0.3)
    model.embeddings[1:] = rng.normal(size=model.embeddings[1:].shape)
    texts = [rng.integers(0, 2**64, size, np.uint64) for size in (0, 1, 2, 9000, 40)]

    def embed(word_hash):
        indices = [
            max(half >> 24, 1)
            for half in (int(word_hash) % 2**32, int(word_hash) >> 32)
        ]
        return np.append(
            model.embeddings[indices[0]], model.embeddings[256 + indices[1]]
        )

    def reference_score(text):
        vectors = [np.zeros(6)] * 2 + list(map(embed, text)) + [np.zeros(6)] * 3
        logit = model.intercept[0]
        for i, width in enumerate(np.repeat(SMALL_DESIGN.widths, SMALL_DESIGN.filters)):
            kernel = model.filters[i].reshape(-1, 6)[:width]
            max_activation = max(
                sum(
                    weights @ vector
                    for weights, vector in zip(kernel, vectors[start : start + width])
                )
                for start in range(len(text) + 3)
            )
            logit += model.output[i] * max(max_activation + model.biases[i], 0)
        return 1 / (1 + np.exp(-logit))

    assert score_texts(model, texts) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-5
    )


def test_near_duplicates_share_a_fold_and_split_sample_weight():
    texts = [
        *(f"{generate_text(1, 400)} {i}" for i in range(4)),
        *(f"so it is {i}" for i in range(3)),
    ]
    sample = examples.TrainingExamples(pa.table({"text": texts, "label": [0] * 7}))
    assert sample.families.tolist() == [0, 0, 0, 0, 1, 2, 3]
    assert sample.worth.tolist() == [0.25] * 4 + [1] * 3


def test_trains_on_all_samples_and_calibrates_on_out_of_fold_scores(spark, monkeypatch):
    train_sizes, calibration_scores = [], []

    class MemorizingModel:
        """Stub model that scores 1 for texts in its training set and 0 for all others."""

        def __init__(self, texts):
            self.seen = {text.tobytes() for text in texts}

        def scores(self, words, offsets):
            texts = np.split(words, offsets[1:-1])
            return np.array([text.tobytes() in self.seen for text in texts], float)

    def fake_train(texts, *_):
        train_sizes.append(len(texts))
        return MemorizingModel(texts)

    def spy_language_thresholds(labelled_df, min_rows):
        calibration_scores.extend(row.score for row in labelled_df.collect())
        return language_thresholds(labelled_df, min_rows)

    monkeypatch.setattr(examples, "train", fake_train)
    monkeypatch.setattr(
        "rollbook.llm.toxicity.language_thresholds", spy_language_thresholds
    )
    rows, labels = make_toxic_corpus()
    docs_df = documents(
        spark, [(doc_id, f"{generate_text(1, 30)} {text}") for doc_id, text in rows]
    )
    result_df = classify(docs_df, make_labels_df(spark, labels))
    n_train = docs_df.where(~is_held_out()).count()
    assert (
        max(train_sizes) == n_train == result_df.where("score = 1").count()
        and sum(train_sizes) == 4 * n_train
    )
    assert calibration_scores == [0] * n_train


def test_wider_filters_learn_word_order_at_any_position():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 2**64, 12, np.uint64)

    def make_text(label, size=6):
        return np.insert(
            rng.choice(words[2:], size), size // 2, words[[label, 1 - label]]
        )

    labels = np.arange(200) % 2
    model = train([make_text(label) for label in labels], labels, SMALL_DESIGN)
    scores = score_texts(
        model, [make_text(0), make_text(1), make_text(0, 16_378), make_text(1, 40_000)]
    )
    assert (scores >= 0.5).tolist() == [False, True, False, True]


def test_held_out_precision_and_recall_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scores_df = toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scores_df.where("held_out").collect()
    for prediction_col in ("predicted", "rejected"):
        true_positives = sum(row.toxic and row[prediction_col] for row in rows)
        assert true_positives >= 0.9 * sum(row[prediction_col] for row in rows)
        assert true_positives >= 0.85 * sum(row.toxic for row in rows)


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark):
    rows, labels = make_toxic_corpus()
    docs_df, labels = documents(spark, rows), make_labels_df(spark, labels)
    flipped_labels_df = labels.withColumn(
        "toxic", F.abs(F.col("toxic") - is_held_out().cast("int"))
    )
    modified_docs_df = docs_df.withColumns(
        {"lang": F.lit("de"), "source": F.lit("other")}
    )
    baseline, actual = (
        sorted(classify(*inputs).select("doc_id", "score").collect())
        for inputs in ((docs_df, labels), (modified_docs_df, flipped_labels_df))
    )
    assert baseline == actual and all(
        (score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in baseline
    )


def test_per_language_thresholds_separate_classes(spark):
    score_ranges = {"low": (0.1, 0.305), "high": (0.705, 0.9), None: (0.1, 1.0)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in score_ranges.items()
        for label in (0, 0, 1, 1)
    ]
    labelled_df = table(
        spark, [*rows, ("rare", 0.2, 1)], "lang string, score double, label int"
    )
    assert dict(language_thresholds(labelled_df, 2).collect()) == {
        "low": 0.3,
        "high": 0.71,
        None: 0.5,
    }


def test_handles_edge_case_rows(spark):
    rows, labels = make_toxic_corpus()
    rows += [
        *make_edge_case_rows(),
        (None, generate_text(7, 50_000) + " grawlix", None, None),
    ]
    labels += [(None, 1), (1, None), (2, 0), (4, 0), (4, 0), (7, 0), (100, 0)]
    docs_df, labels = map(
        with_clashing_columns, (documents(spark, rows), make_labels_df(spark, labels))
    )
    result = classify(docs_df, labels).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    filtered_df = drop_toxic(docs_df, labels)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows) - 76
    )


def test_handles_empty_inputs(spark):
    assert (
        classify(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect() == []
    )
    assert (
        not classify(documents(spark, [(1, "a")]), make_labels_df(spark, []))
        .first()
        .rejected
    )
