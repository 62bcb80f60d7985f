"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the other tables. Its output is written to Parquet, so an executor failure recomputes at most one
stage.

Every stage handles nulls in any column, duplicate rows, texts of any length and empty input. All
but the last preserve their input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import read_table, write_step
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.packing import pack_documents, with_checksums
from rollbook.llm.secret_scan import redact_secrets
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null, empty and blank texts belong to the same cluster.

    The row with the lowest doc_id (nulls last) is kept. Ties are broken by the lowest text hash,
    then by the lowest full-row hash. Exact duplicates are reduced to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars.

    Copied example values and bare numbers are not redacted. Null texts stay null.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows into sequence segments. Null text is treated as empty."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_step(stage(spark, docs, sf_dir))
    return docs
