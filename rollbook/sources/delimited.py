"""Read and write CSV files, preserving whitespace, empty strings and nulls.

Null is written as ``\\N``. Line breaks are percent-encoded, so each record occupies one line and
large files remain splittable across tasks.
"""

from collections.abc import Iterable, Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MALFORMED_COLUMN = "malformed_line"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The percent sign is escaped first and unescaped last.
_ESCAPES = [(character, f"%{ord(character):02X}") for character in "%\\\n\r\0"]


def write_delimited(df: DataFrame, folder: str | PathLike) -> None:
    """Write a DataFrame as CSV. The output folder must not already exist."""
    escaped_columns = {
        name: _apply_replacements(name, _ESCAPES)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(escaped_columns).write.options(**_CSV_OPTIONS).csv(str(folder))


def read_delimited(
    spark: SparkSession, folder: str | PathLike, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings so that values that fail to cast can be reported.

    A header that does not match ``columns`` raises an error. Lines with too many or too few fields
    are preserved verbatim in ``MALFORMED_COLUMN``.
    """
    schema = ", ".join(f"{name} string" for name in [*columns, MALFORMED_COLUMN])
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        str(folder), enforceSchema=False, columnNameOfCorruptRecord=MALFORMED_COLUMN
    )
    unescapes = [(escaped, plain) for plain, escaped in reversed(_ESCAPES)]
    return df.withColumns(
        {name: _apply_replacements(name, unescapes) for name in columns}
    )


def _apply_replacements(
    column_name: str, replacements: Iterable[tuple[str, str]]
) -> Column:
    column = F.col(column_name)
    for old, new in replacements:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column
