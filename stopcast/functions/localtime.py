"""Calendar fields in the feed's local time.

The feed's clocks run on a fixed UTC offset (UTC+05:30, no daylight saving).
Fields are derived arithmetically from the instant's epoch seconds plus the
offset, so results never depend on the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's local clock: UTC+05:30.
FEED_UTC_OFFSET_SECONDS = 5 * 3600 + 30 * 60

SECONDS_PER_DAY = 86400


def _local_seconds(ts: Column, offset_seconds: int) -> Column:
    return F.unix_seconds(ts) + F.lit(offset_seconds)


def local_hour(ts: Column, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> Column:
    """Hour of day 0-23 on the local clock."""
    return (F.pmod(_local_seconds(ts, offset_seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def _local_day_number(ts: Column, offset_seconds: int) -> Column:
    return F.floor(_local_seconds(ts, offset_seconds) / SECONDS_PER_DAY)


def local_weekday(ts: Column, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> Column:
    """Day of week on the local clock, 1 = Sunday ... 7 = Saturday.

    1970-01-01 was a Thursday (5 in this numbering).
    """
    return (F.pmod(_local_day_number(ts, offset_seconds) + 4, F.lit(7)) + 1).cast("int")


def local_date(ts: Column, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> Column:
    """Calendar date on the local clock."""
    return F.date_from_unix_date(_local_day_number(ts, offset_seconds).cast("int"))


def service_date(day: Column) -> Column:
    """The calendar date of a ``YYYYMMDD`` number, NULL if it is none."""
    text = day.cast("string")
    return F.when(text.rlike(r"^\d{8}$"), F.regexp_replace(text, r"^(....)(..)(..)$", "$1-$2-$3").try_cast("date"))


def _offset_text(offset_seconds: int) -> str:
    sign = "+" if offset_seconds >= 0 else "-"
    minutes = abs(offset_seconds) // 60
    return f"{sign}{minutes // 60:02d}:{minutes % 60:02d}"


def local_wall_time_to_timestamp(
    text: Column, offset_seconds: int = FEED_UTC_OFFSET_SECONDS
) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' local wall-clock text into an instant.

    The offset is appended to the text, so parsing is independent of the session
    zone. Unreadable text gives NULL.
    """
    with_zone = F.concat(text, F.lit(" " + _offset_text(offset_seconds)))
    return F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ss XXX"))
