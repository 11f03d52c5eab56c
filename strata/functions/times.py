"""Time parsing and UTC calendar arithmetic.

Producers send times as text in several ISO-8601 shapes.  ``parse_utc_time``
accepts exactly the shapes below and turns anything else into NULL instead of
failing the job (ANSI mode stays on for everything else).  Calendar helpers
work on the UTC instant, whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time texts:
#   YYYY-MM-DDTHH:MM:SS[.fraction] followed by 'Z' or a +HH:MM / -HH:MM offset
#   YYYY-MM-DD HH:MM:SS[.fraction] with no zone, meaning UTC
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
SPACE_SEPARATED_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text form of an instant used inside event keys and audit records.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str) -> Column:
    """Parse accepted time text to a timestamp; NULL for any other text.

    Impossible dates and times (Feb 30, hour 25) also give NULL.
    """
    t = _col(text)
    normalised = F.when(t.rlike(ISO_WITH_ZONE), t).when(
        t.rlike(SPACE_SEPARATED_UTC), F.concat(t, F.lit("Z"))
    )
    return normalised.try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """ISO weekday of an instant in UTC: 1 for Monday to 7 for Sunday."""
    return F.pmod(F.dayofweek(utc_date(ts)) + 5, 7) + 1


def week_start(day: Column | str) -> Column:
    """Monday starting the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """An instant as UTC text in ``KEY_TIME_FORMAT``, whatever the session zone.

    Goes by the microseconds since 1970: local times repeat or don't exist when clocks change.
    """
    seconds = (F.unix_micros(_col(ts)) / F.lit(MICROS_PER_SECOND).cast("decimal(18,0)")).cast("decimal(18,6)")
    wall_clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    text = wall_clock.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def days_between(as_of: dt.date | Column, ts: Column | str) -> Column:
    """Whole calendar days from the UTC date of ``ts`` to ``as_of``.

    NULL when ``ts`` is NULL; negative when ``ts`` falls after ``as_of``.
    """
    end = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return F.datediff(end, utc_date(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, with microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )
