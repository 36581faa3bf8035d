"""Value cleaning for text feeds.

A raw value is cleaned in a fixed order: every double quote is deleted, leading
and trailing ASCII spaces are trimmed (tabs and non-breaking spaces are data,
not padding), an empty result becomes NULL, and the text is then cast to the
target type. A value that does not cast, or overflows, becomes NULL whatever the
session's ANSI setting, unless ``on_error="raise"`` asks for a hard failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the span of
# instants a Spark timestamp can represent as a calendar date.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def clean_text(c: Column) -> Column:
    """Quotes removed, outer spaces trimmed, blank as NULL; still text."""
    s = F.replace(c.cast("string"), F.lit('"'), F.lit(""))
    s = F.trim(s, F.lit(" "))
    return F.nullif(s, F.lit(""))


def _cast(s: Column, dtype: T.DataType, on_error: str) -> Column:
    if on_error == "null":
        return F.try_cast(s, dtype) if hasattr(F, "try_cast") else s.try_cast(dtype)
    if on_error == "raise":
        return s.cast(dtype)
    raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (UTC) to the timestamp of that instant; NULL outside years 1-9999.

    Works on the instant directly, so the session time zone plays no part and a
    repeated daylight-saving hour cannot shift it.
    """
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def clean_to(c: Column, dtype: T.DataType, on_error: str = "null") -> Column:
    """Clean a text column and cast it to ``dtype``.

    ``TimestampType`` means the text holds epoch seconds: it is cast to a 64-bit
    integer first and then turned into the timestamp of that instant.
    """
    s = clean_text(c)
    if isinstance(dtype, T.StringType):
        return s
    if isinstance(dtype, T.TimestampType):
        return epoch_seconds_to_timestamp(_cast(s, T.LongType(), on_error))
    return _cast(s, dtype, on_error)
