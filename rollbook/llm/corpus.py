"""Helpers for reading corpus tables, keying documents and joining results back to source rows."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches
from rollbook.llm.texts import BLOCK_BYTES, blocks
from rollbook.operators.skew import skew_safe_join
from rollbook.session import switched_on
from rollbook.sources.scratch import materialize, materialize_by_key

# Composite key that identifies and orders documents. Neither column is ever null.
KEY_COLUMNS = ["doc_key", "text_hash"]
KEY_SCHEMA = "doc_key bigint, text_hash bigint"

# Sentinel doc_key for a null doc_id.
NULL_ID_KEY = 2**63 - 1

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory of corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Return a column as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the expressions that derive ``KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_KEY))
    return [doc_key.alias("doc_key"), F.xxhash64(sanitize_text()).alias("text_hash")]


def doc_id_from_key() -> Column:
    """Convert ``doc_key`` back to ``doc_id``."""
    return F.nullif("doc_key", F.lit(NULL_ID_KEY)).alias("doc_id")


def select_keyed_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``KEY_COLUMNS``, any extra columns and the sanitized ``text``."""
    return docs_df.select(*key_columns(), *extra_cols, sanitize_text())


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*key_columns(), F.struct("*").alias("row"))


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove the rejected documents with an anti join on ``KEY_COLUMNS``."""
    return skew_safe_join(
        select_keyed_rows(docs_df),
        rejected_df.select(*KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
        "anti",
    ).select("row.*")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, setting the session's Arrow batch size to 4 MB if it is not configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")
    return df.mapInArrow(func, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each small block of rows to a result batch. The input must have a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, blocks(batches, block_bytes)), schema
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with cloudpickle, since executors may not have its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def write_step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result and have Spark clean up its obsolete shuffle files.

    Peak disk usage then depends on the job's largest step instead of the sum of all its steps.
    """
    with switched_on(df.sparkSession, _SHUFFLE_CLEANUP_SETTING):
        return materialize(df)


def materialize_texts(docs_df: DataFrame) -> DataFrame:
    """Materialize the distinct keyed texts so joins on ``KEY_COLUMNS`` shuffle only the other side."""
    with switched_on(docs_df.sparkSession, _SHUFFLE_CLEANUP_SETTING):
        return materialize_by_key(select_keyed_texts(docs_df), *KEY_COLUMNS)


def aggregate_mark_bitmaps(positions_df: DataFrame) -> DataFrame:
    """Aggregate the zero-based positions in ``place`` into one ``marks`` bitmap per document key."""
    words_df = positions_df.groupBy(
        *KEY_COLUMNS, F.expr("shiftright(place, 6) AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, place)) AS bits"))
    return words_df.groupBy(*KEY_COLUMNS).agg(
        F.expr("collect_list(struct(word, bits)) AS marks")
    )


def decode_mark_bitmaps(marks: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Decode bitmaps into one boolean mask for a block, given its document offsets in ``bounds``."""
    words = marks.flatten()
    word_offsets = (
        bounds[marks.value_parent_indices().to_numpy()]
        + 64 * words.field("word").to_numpy()
    )
    bits = np.unpackbits(
        words.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    word, bit = np.divmod(np.flatnonzero(bits), 64)
    mask = np.zeros(bounds[-1], np.bool_)
    mask[word_offsets[word] + bit] = True
    return mask
