"""String width, padding and normalization expressions. "Space" always means U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions import ColumnOrName, as_column


def text_width(text: ColumnOrName) -> Column:
    """Count code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces. Unlike ``rpad``, this does not truncate longer strings."""
    text = as_column(text)
    return F.when(F.length(text) < width, F.rpad(text, width, " ")).otherwise(text)


def to_fixed_width(text: ColumnOrName, width: int) -> Column:
    """Return a string of exactly ``width`` code points, or null if the text does not fit."""
    return F.when(text_width(text) <= width, F.rpad(text, width, " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for matching; null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))
