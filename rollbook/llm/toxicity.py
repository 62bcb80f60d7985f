"""Score documents for toxicity and filter them using per-language thresholds."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import with_columns
from rollbook.llm.convnet import ConvNet, ConvNetConfig
from rollbook.llm.corpus import (
    KEY_SCHEMA,
    doc_id_from_key,
    select_keyed_texts,
    map_blocks,
    read_table,
    share,
    exclude_documents,
    write_step,
)
from rollbook.llm.examples import TrainingExamples
from rollbook.llm.texts import hash_terms
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.tables import create_summary_df

NEUTRAL_THRESHOLD = 0.5

_SCORE_BINS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings for the classifier.

    The final network is trained on a full sample of at most ``sample_rows`` distinct texts and
    ``sample_bytes`` bytes, excluding texts larger than ``text_bytes``. Thresholds are calibrated on
    all labelled rows using out-of-sample scores, for which the sample is split into ``folds``. A
    language gets its own threshold if it has at least ``min_calibration_rows`` labelled rows per
    class, and falls back to 0.5 otherwise.
    """

    sample_rows: int = 10_000
    sample_bytes: int = 48 << 20
    text_bytes: int = 256 << 10
    folds: int = 4
    min_calibration_rows: int = 20
    design: ConvNetConfig = ConvNetConfig()


def is_held_out() -> Column:
    """Flag the holdout set, which is never trained on: 20% of ``doc_id`` values, plus null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def classify(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``labels.toxic``, score each full text, and calibrate a threshold per language.

    Returns the document key, doc_id, lang, score, threshold and rejected for each input row,
    regardless of its id. The score depends only on the text. Null text is scored as empty, and a
    null language forms its own group. Null labels are ignored, and conflicting labels resolve to
    toxic. Nothing is rejected unless the labels include both classes. Empty input produces empty
    output, and other columns are ignored.
    """
    train_labels = labels.where(~is_held_out() & F.isnotnull("toxic"))
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.expr("int(max(int(toxic)) > 0) AS label")
    )
    network, out_of_fold = fit_classifier(docs, doc_labels, config)
    scores = write_step(score_documents(docs, network))
    labelled = skew_safe_join(scores, doc_labels, "doc_id").join(
        F.broadcast(out_of_fold), "text_hash", "left"
    )
    out_of_sample = labelled.withColumn("score", F.coalesce("unseen_score", "score"))
    thresholds = language_thresholds(out_of_sample, config.min_calibration_rows)
    with_thresholds = skew_safe_join(
        scores, write_step(thresholds), "lang", "left", match_nulls=True
    )
    with_thresholds = with_thresholds.withColumn(
        "threshold", F.coalesce("threshold", F.lit(NEUTRAL_THRESHOLD))
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Filter out the documents that ``classify`` rejects, preserving all columns."""
    return exclude_documents(docs, classify(docs, labels, config).where("rejected"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score, with predictions at 0.5 and at its language's threshold."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    predicted = (F.col("score") >= NEUTRAL_THRESHOLD).cast("int").alias("predicted")
    return classify(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def fit_classifier(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[ConvNet, DataFrame]:
    """Train on a bounded sample of the documents with a ``label`` of 0 or 1 in ``doc_labels``.

    Returns the network and the out-of-fold score (``unseen_score``) of each sampled text_hash.
    """
    sample = _sample_training_data(docs, doc_labels, config)
    network, scores = TrainingExamples(sample).cross_fit(config.design, config.folds)
    rows = list(zip(sample["text_hash"].to_pylist(), scores.tolist()))
    return network, create_summary_df(
        docs.sparkSession, rows, "text_hash bigint, unseen_score double"
    )


def score_documents(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Return the document key, lang, score and doc_id. The broadcast network has a fixed size."""
    score_fn = partial(_score_block, share(docs.sparkSession, network))
    texts = select_keyed_texts(docs, F.col("lang").cast("string"))
    scores = map_blocks(texts, score_fn, f"{KEY_SCHEMA}, lang string, score double")
    return scores.select("*", doc_id_from_key())


def language_thresholds(labelled: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, using every row's score and label.

    Thresholds are multiples of 0.01. Ties go to the threshold closest to 0.5.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("bin")
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.count("*").alias("n"), F.sum("label").alias("hits")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("bin"))
    min_equivalent_threshold = (
        F.lead("bin", default=0).over(desc_window) + 1
    ) / _SCORE_BINS
    capped_threshold = F.least(F.col("bin") / _SCORE_BINS, F.lit(NEUTRAL_THRESHOLD))
    n_toxic = F.sum("hits").over(lang_window)
    n_rows = F.sum("n").over(lang_window)
    candidates = histogram.select(
        "lang",
        F.greatest(capped_threshold, min_equivalent_threshold).alias("threshold"),
        (
            2
            * F.sum("hits").over(desc_window)
            / (F.sum("n").over(desc_window) + n_toxic)
        ).alias("f1"),
        ((F.least(n_toxic, n_rows - n_toxic) >= min_rows) & (F.col("bin") > 0)).alias(
            "usable"
        ),
    )
    best_threshold = f"max_by(threshold, struct(f1, -abs(threshold - {NEUTRAL_THRESHOLD}), threshold))"
    return (
        candidates.where("usable")
        .groupBy("lang")
        .agg(F.expr(best_threshold).alias("threshold"))
    )


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample the labelled texts with the lowest hashes, checking sizes before collecting them."""
    texts = select_keyed_texts(docs, "doc_id")
    sizes = texts.select("doc_id", "text_hash", F.octet_length("text").alias("size"))
    eligible = skew_safe_join(
        sizes.where(F.col("size") <= config.text_bytes), doc_labels, "doc_id"
    )
    deduplicated = eligible.groupBy("text_hash", "size").agg(F.max("label"))
    selected = []
    remaining_bytes = config.sample_bytes
    for text_hash, size, label in deduplicated.orderBy("text_hash").take(
        config.sample_rows
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            break
        selected.append((text_hash, label))
    sample_labels = F.broadcast(
        create_summary_df(docs.sparkSession, selected, "text_hash bigint, label int")
    )
    sample = (
        texts.join(sample_labels, "text_hash")
        .select("text_hash", "label", "text")
        .distinct()
    )
    return sample.toArrow().sort_by("text_hash")


def _score_block(network: Broadcast, block: pa.RecordBatch) -> pa.RecordBatch:
    scores = network.value.scores(*hash_terms(block["text"]))
    return with_columns(block.drop_columns("text"), score=scores)
