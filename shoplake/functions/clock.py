"""Arithmetic on epoch milliseconds. All times are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    lit,
    lpad,
    month,
    pmod,
    substring,
    translate,
    try_subtract,
    unix_date,
    when,
    year,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOUR_PARTS = ("year", "month", "day", "hour")


def period_start(time_ms: Column | str, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the hour or day."""
    return try_subtract(time_ms, pmod(time_ms, lit(period_ms)))


def period_number(time_ms: Column | str, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return call_function("div", period_start(time_ms, period_ms), lit(period_ms))


def hour_parts(time_ms: Column | str) -> dict[str, Column]:
    """Return the year, month, day and hour as zero-padded strings for partition paths."""
    date = date_from_unix_date(period_number(time_ms, DAY_MS).cast("int"))
    hour = pmod(period_number(time_ms, HOUR_MS), lit(24))
    return {
        "year": lpad(year(date), 4, "0"),
        "month": lpad(month(date), 2, "0"),
        "day": lpad(dayofmonth(date), 2, "0"),
        "hour": lpad(hour, 2, "0"),
    }


def parse_hour(prefix: Column | str) -> Column:
    """Parse a 'YYYY/MM/DD/HH' prefix to epoch milliseconds, returning null if it is invalid."""
    date = translate(substring(prefix, 1, 10), "/", "-").try_cast("date")
    hour = substring(prefix, 12, 2).try_cast("bigint")
    return when(hour < 24, unix_date(date).cast("bigint") * DAY_MS + hour * HOUR_MS)
