"""UTC calendar arithmetic.

Spark's built-in `date_trunc`, `hour` and `timestamp_diff` depend on the session time zone. These
helpers use epoch microseconds instead, so reports have the same day boundaries in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_RFC_3339 = r"^\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"


def micros_since_period_start(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the microseconds since the start of the timestamp's UTC minute, hour or day."""
    return F.pmod(F.unix_micros(timestamp), F.lit(unit // MICROSECOND))


def floor_to(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate the timestamp to the start of its UTC minute, hour or day."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - micros_since_period_start(timestamp, unit)
    )


def ceil_to(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the first UTC minute, hour or day boundary at or after the timestamp."""
    return floor_to(shift_timestamp(timestamp, unit - MICROSECOND), unit)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift the timestamp by a fixed duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def utc_day(timestamp: Column | str) -> Column:
    """Truncate the timestamp to UTC midnight, which is how all reports represent a day."""
    return floor_to(timestamp, DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    epoch_days = F.call_function(
        "div", F.unix_micros(utc_day(timestamp)), F.lit(DAY // MICROSECOND)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first date of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at UTC midnight."""
    return F.timestamp_micros(F.unix_date(day) * (DAY // MICROSECOND))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.call_function(
        "div", micros_since_period_start(timestamp, DAY), F.lit(HOUR // MICROSECOND)
    )


def weekday_name(timestamp: Column | str) -> Column:
    """Return the English name of the timestamp's UTC weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(utc_date(timestamp)))


def weekday_order(name: Column | str) -> Column:
    """Map a weekday name to its ISO number, from 1 (Monday) to 7 (Sunday)."""
    return F.array_position(
        F.lit(list(WEEKDAYS)), F.col(name) if isinstance(name, str) else name
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in milliseconds, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1000)
    )


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds. Invalid formats or dates return null.

    Leap seconds and offsets beyond 18 hours, which Spark cannot represent, also return null.
    """
    # A cast alone would also accept date-only strings and treat times without a zone as local.
    return F.when(
        text.rlike(_RFC_3339), F.translate(text, "tz", "TZ").try_cast("timestamp_ltz")
    )
