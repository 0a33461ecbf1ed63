"""Date and time expressions, always in UTC.

Values are computed from epoch seconds, which makes them independent of the session time zone and
locale and avoids a per-row time zone lookup.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_EPOCH_WEEKDAY = WEEKDAYS.index("Thu")


def hour_of_day(instant: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), DAY) / HOUR).cast("int")


def epoch_day(instant: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(instant) / DAY).cast("int")


def date_of(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(instant))


def weekday_index(instant: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(epoch_day(instant) + _EPOCH_WEEKDAY, 7)


def weekday_label(instant: Column | str) -> Column:
    """Return the abbreviated day name, ``Mon`` to ``Sun``."""
    return F.lit(list(WEEKDAYS))[weekday_index(instant)]


def weekday_position(label: Column | str) -> Column:
    """Return a weekday label's sort key: 1 (``Mon``) to 7 (``Sun``), or 8 for any other value."""
    position = F.find_in_set(label, F.lit(",".join(WEEKDAYS)))
    return F.when(position > 0, position).otherwise(len(WEEKDAYS) + 1)


def week_start(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.date_from_unix_date(epoch_day(instant) - weekday_index(instant))


def is_weekend(instant: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday_index(instant) >= WEEKDAYS.index("Sat")


def day_type(instant: Column | str) -> Column:
    """Return ``Weekend`` for Saturday and Sunday, otherwise ``Weekday``."""
    return F.when(is_weekend(instant), "Weekend").otherwise("Weekday")


def window_label(instant: Column | str, width_hours: int = 3) -> Column:
    """Return the start hour of the time-of-day window as a string: ``0``, ``3`` ... ``21``."""
    return (F.floor(hour_of_day(instant) / width_hours) * width_hours).cast("string")


def window_labels(width_hours: int = 3) -> list[str]:
    """Return all possible `window_label` values in chronological order."""
    return [str(hour) for hour in range(0, 24, width_hours)]


def truncate_timestamp(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / seconds) * seconds)


def hour_of_week(instant: Column | str) -> Column:
    """Truncate to the hour and map to the same weekday and hour in the epoch's first week."""
    return F.timestamp_seconds(
        F.floor(F.pmod(F.unix_seconds(instant), WEEK) / HOUR) * HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def start_of_day(day: dt.date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
