"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc_key text_hash row marks place span spans kept first start fingerprint component score "
    "threshold rejected cohort vector stream item_id findings verdict count"
).split()

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zö".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words, with sentences and lines of varying length."""
    rng = random.Random(seed)

    def generate_word() -> str:
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 5, 8, 3])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(num_words)).rstrip(" ,.\n") + "."


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""

    def make_row(doc_id, text, lang="en", source="web") -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return table(spark, (make_row(*row) for row in rows), DOCUMENT_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return rows.withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMNS if name not in rows.columns}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, blank and very long text, duplicate rows and ids."""
    return [
        (1, None, None, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (5, generate_text(5, 80), None, "web"),
        (5, generate_text(50, 80), "en", None),
        (None, generate_text(6, 80)),
        (None, None),
        (7, generate_text(7, 120_000)),
        (8, "x" * 300_000),
        (-9, "één"),
    ]
