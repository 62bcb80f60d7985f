"""JSON canonicalization using only column expressions, so equal values serialize identically.

A variant sorts keys and drops whitespace, but distinguishes ``1e2`` from ``100``. Numbers are
therefore normalized first: to a plain decimal without redundant zeros if it fits in 38 digits, and
otherwise to the nearest double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_NUMBER_PATTERN = r"(\d+)(?:\.(\d+))?(?:[eE]([-+]?\d+))?"
_TOKEN_PATTERN = rf'{JSON_STRING_PATTERN}|{_NUMBER_PATTERN}|[^"\d]+'
_MAX_DIGITS = 38
_NON_PLAIN_DECIMAL_PATTERN = rf"\d[eE]|[\d.]{{{_MAX_DIGITS + 1}}}"

# Spark stops parsing after the first value, so this sentinel is appended to detect trailing content.
_END_SENTINEL = "the end of one whole JSON value"


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value with no duplicate object keys."""
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return F.try_variant_get(with_sentinel, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def parse_canonical(text: Column) -> Column:
    """Parse JSON into a canonical variant.

    Returns null if ``is_valid_json`` is false or any number is outside the range of a double.
    """
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), _canonicalize_token
    )
    normalized = F.when(
        text.rlike(_NON_PLAIN_DECIMAL_PATTERN), F.array_join(tokens, "", "?")
    )
    return F.when(is_valid_json(text), F.try_parse_json(normalized.otherwise(text)))


def _canonicalize_token(token: Column) -> Column:
    """Normalize an unsigned number, or return null if out of range. Other tokens are unchanged."""
    integer, fraction, exponent = (
        F.regexp_extract(token, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    unpadded = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    digits = F.rtrim(unpadded, F.lit("0"))
    point_pos = (
        F.length(unpadded)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("int"), F.lit(0))
    )
    scale = F.length(digits) - point_pos
    as_double = token.try_cast("double")
    return (
        F.when(~token.rlike(r"^\d"), token)
        .when(digits == "", "0")
        .when(as_double.isin(0.0, float("inf")), None)
        .when(
            F.greatest(point_pos, scale, F.length(digits)) > _MAX_DIGITS,
            as_double.cast("string"),
        )
        .when(scale <= 0, F.concat(digits, F.repeat(F.lit("0"), -scale)))
        .when(
            point_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
        )
        .otherwise(
            F.concat(F.left(digits, point_pos), F.lit("."), F.right(digits, scale))
        )
    )
