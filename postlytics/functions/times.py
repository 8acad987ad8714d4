"""UTC date and hour expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName, floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(instant), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def parse_post_time(text: ColumnOrName) -> Column:
    """The instant written like ``Wed Mar 06 12:00:00 +0000 2024``, or null if unreadable."""
    # Spark can format weekday names but not parse them.
    without_weekday = F.regexp_extract(
        text, r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.* [0-9]{4})\z", 1
    )
    return F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy"))
