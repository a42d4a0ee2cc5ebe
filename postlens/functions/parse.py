"""Column expressions that read the dump's text values.

All of them are built-in Spark expressions (JVM-side, whole-stage codegen),
deterministic, and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer with optional sign and surrounding white space.
INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# An ISO local time with an optional millisecond fraction.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"
# One item of a tag list such as <c#><.net>.
TAG_ITEM = r"<([^<>]+)>"
# A whole tag list: empty, or a run of non-empty <item>s.
TAG_LIST_TEXT = r"^(<[^<>]+>)*\z"
# A word of the lossy tag splitting: Unicode letters or numbers, '_', '.', '-'.
TAG_WORD = r"[\p{L}\p{N}_.-]+"


def int_value(text: Column, type_: str = "bigint") -> Column:
    """The integer a text holds, or null: ' 77' is 77; '12.0', '1,204', '' are null."""
    return F.regexp_extract(text, INT_TEXT, 1).try_cast(type_)


def time_value(text: Column) -> Column:
    """A ``YYYY-MM-DDTHH:MM:SS[.fff]`` text as a wall-clock TIMESTAMP_NTZ, else null."""
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))


def tag_list(text: Column) -> Column:
    """The texts between '<' and '>', in order, whole, repeats kept; never null."""
    return F.coalesce(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TAG_ITEM), 1),
        F.array().cast("array<string>"),
    )


def tag_words(text: Column) -> Column:
    """The lossy word split of a Tags text: '<c#><.net>' gives [c, .net]."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TAG_WORD), 0)


def bracket_list(items: Column) -> Column:
    """Render a string list as '[a, b]', the way a Python list of words prints."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a wall-clock time, floored."""
    return F.unix_timestamp(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start, each first floored to whole epoch seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def hour_bucket(seconds: Column, width: int = 3600) -> Column:
    """Elapsed-time bucket: 1 to ``width`` seconds is bucket 1."""
    return F.ceil(seconds / F.lit(width)).cast("bigint")


def wall_clock_to_utc(ts: Column, zone: str) -> Column:
    """Read a wall-clock time in ``zone`` and give the same instant's UTC wall clock.

    A skipped local time moves forward by the gap, a repeated one takes the
    earlier instant.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def utc_to_wall_clock(ts: Column, zone: str) -> Column:
    """The wall clock in ``zone`` of a UTC wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def week_window(ts: Column) -> Column:
    """Seven-day tumbling window aligned to 1970-01-01 (a Thursday)."""
    return F.window(ts, "7 days")


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970 of a wall-clock time, floored."""
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1000).cast("bigint") % 1000
    return epoch_seconds(ts) * 1000 + fraction
