"""Weekday, time-of-day and timestamp expressions. Times of day are seconds since midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions import ColumnOrName, as_column

# Valid day names for a meeting.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# H:MM or HH:MM with optional :SS. Anchored with \z because $ would allow a trailing newline.
_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def weekday(text: ColumnOrName) -> Column:
    """Normalize a day name (e.g. ``Monday``), ignoring case and trailing spaces; null if invalid."""
    return F.coalesce(*(F.when(_matches_any_word(text, day), day) for day in WEEKDAYS))


def is_weekday(text: ColumnOrName) -> Column:
    """Return whether the text is a full English weekday name; null for null input."""
    return _matches_any_word(text, *WEEKDAYS)


def is_clock_time(text: ColumnOrName) -> Column:
    """Return whether the entire text is a time from 0:00 to 23:59:59; null for null input."""
    return as_column(text).rlike(_CLOCK_TIME_PATTERN)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a time of day into seconds since midnight; null if invalid."""
    text, colon_pos = as_column(text), F.instr(text, ":")
    hours = F.substring_index(text, ":", 1).cast("int")
    minutes = F.substring(text, colon_pos + 1, 2).cast("int")
    seconds = F.lpad(F.substring(text, colon_pos + 4, 2), 2, "0").cast("int")
    return F.when(is_clock_time(text), hours * 3600 + minutes * 60 + seconds)


def format_time(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as 24-hour ``HH:MM``. Seconds are truncated, not rounded."""
    seconds = as_column(seconds)
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds % 3600 / 60)
    return F.concat(
        F.lpad(hours.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"),
    )


def to_week_seconds(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Convert a day name (e.g. ``Monday``) and a time of day to seconds since Monday 00:00."""
    day_offsets = ", ".join(
        f"'{name}', {index * SECONDS_PER_DAY}" for index, name in enumerate(WEEKDAYS)
    )
    return F.expr(f"map({day_offsets})")[as_column(day)] + as_column(seconds)


def weekday_name(week_seconds: ColumnOrName) -> Column:
    """Return the day name for a value produced by ``to_week_seconds``."""
    return F.lit(list(WEEKDAYS))[
        F.floor(as_column(week_seconds) / SECONDS_PER_DAY).cast("int")
    ]


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds, independent of the session time zone."""
    elapsed = as_column(end) - as_column(start)
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def _matches_any_word(text: ColumnOrName, *words: str) -> Column:
    return F.rlike(text, F.lit(rf"(?i)\A({'|'.join(words)}) *\z"))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
