"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Day number for null timestamps; sorts before every valid day.
NULL_DAY_SENTINEL = -(10**9)


def period(time: str, micros: int) -> Column:
    """Return the index of the ``micros``-long bucket containing ``time``, from the Unix epoch."""
    return F.expr(
        f"(unix_micros({time}) - pmod(unix_micros({time}), {micros})) div {micros}"
    )


def day_number(time: str) -> Column:
    """Return UTC days since the Unix epoch, or ``NULL_DAY_SENTINEL`` for a null timestamp."""
    return F.coalesce(
        period(time, MICROS_PER_DAY).cast("int"), F.lit(NULL_DAY_SENTINEL)
    )


def utc_hour(time: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period(time, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(time: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period(time, MICROS_PER_DAY).cast("int"))


def utc_week(time: str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")
