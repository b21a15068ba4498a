"""Time expressions that do not depend on the session time zone.

Device time is a 64-bit count of epoch seconds (some devices send milliseconds;
their values are taken as given).  UTC days and windows are computed with integer
arithmetic so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch-day number of 9999-12-31, the last date a DATE column can hold portably.
LAST_PORTABLE_DAY = 2932896
# A device timestamp above this is too large to be epoch seconds (year 5138).
MAX_PLAUSIBLE_SECONDS = 100_000_000_000


# Largest epoch-second count whose microseconds still fit in 64 bits.
_MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def floor_div(x: Column, n: int) -> Column:
    """Exact integer floor division of a 64-bit column by a positive constant; defined for every 64-bit value."""
    return F.call_function("div", x, F.lit(n)) - F.when(x % F.lit(n) < 0, F.lit(1)).otherwise(F.lit(0))


def plain_seconds(ts: Column) -> Column:
    """Epoch seconds of a device timestamp: counts too large for seconds are divided by 1000, rounding down, until they fit."""
    limit = F.lit(MAX_PLAUSIBLE_SECONDS)
    millis, micros, nanos = (floor_div(ts, 1000 ** power) for power in (1, 2, 3))
    return F.when(ts <= limit, ts).when(millis <= limit, millis).when(micros <= limit, micros).otherwise(nanos)


def event_time(ts: Column, unit: str = "s") -> Column:
    """Event-time TIMESTAMP from an epoch count in seconds (``unit="s"``) or milliseconds (``"ms"``).

    Counts too large for a TIMESTAMP give null instead of an overflow error.
    """
    if unit == "s":
        limit = _MAX_TIMESTAMP_SECONDS
        fn = F.timestamp_seconds
    elif unit == "ms":
        limit = _MAX_TIMESTAMP_SECONDS * 1000
        fn = F.timestamp_millis
    else:
        raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")
    return F.when(ts.between(-limit, limit), fn(ts))


def portable_timestamp(seconds: Column) -> Column:
    """TIMESTAMP of epoch seconds; null outside the years 1 to 9999."""
    first, last = -719162 * SECONDS_PER_DAY, (LAST_PORTABLE_DAY + 1) * SECONDS_PER_DAY - 1
    return F.when(seconds.between(first, last), F.timestamp_seconds(seconds))


def utc_day_of_seconds(ts: Column) -> Column:
    """UTC calendar date of epoch seconds; null past 9999-12-31 or before 0001-01-01."""
    days = floor_div(ts, SECONDS_PER_DAY)
    return F.when(
        days.between(-719162, LAST_PORTABLE_DAY), F.date_from_unix_date(days.cast("int"))
    )


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    days = floor_div(F.unix_micros(ts), SECONDS_PER_DAY * 1_000_000)
    return F.date_from_unix_date(days.cast("int"))
