"""Touchpoint ordering, and aggregates that find a journey's first and last touch without sorting.

All of these support map-side partial aggregation, so skew adds no cost even if one user accounts
for a third of the log.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ascending with nulls first, so a conversion sorts after an impression with the same timestamp.
TOUCH_ORDER = ("time", "conversion", "channel")

# Epoch microseconds used for null timestamps; far earlier than any valid date.
NULL_TIME_SENTINEL = -(2**61)
TIME_MICROS_SQL = f"coalesce(unix_micros(time), {NULL_TIME_SENTINEL})"


def _touch_struct_sql(where: str) -> str:
    return f"CASE WHEN channel IS NOT NULL AND ({where}) THEN struct(time, conversion, channel) END"


def first_touch(where: str = "true") -> Column:
    """Aggregate to the first touch with a non-null channel, as a struct in ``TOUCH_ORDER``."""
    return F.expr(f"min({_touch_struct_sql(where)})")


def last_touch(where: str = "true") -> Column:
    """Aggregate to the last touch with a non-null channel, as a struct in ``TOUCH_ORDER``."""
    return F.expr(f"max({_touch_struct_sql(where)})")


def last_conversion_flag() -> Column:
    """Aggregate to the latest non-null conversion flag.

    The timestamp and flag are packed into a fixed-width decimal key to allow hash aggregation.
    """
    return F.expr(f"max_by(conversion, {TIME_MICROS_SQL} * {2**32}BD + conversion)")


def outcome_rank(where: str = "true") -> Column:
    """Aggregate to a number encoding the latest conversion flag's timestamp and whether it is 1.

    Merge partial ranks for a journey with ``max`` and decode the result with :func:`converts`.
    Using a number instead of a struct lets Spark use its code-generated hash aggregate.
    """
    flag_code = "(int(conversion >= 1) + int(conversion > 1))"
    return F.expr(
        f"max(CASE WHEN {where} THEN {TIME_MICROS_SQL} * 3 + {flag_code} END)"
    )


def converts(rank: Column) -> Column:
    """Return whether an :func:`outcome_rank` represents a converted journey. Never null."""
    return F.pmod(rank, 3).eqNullSafe(1)
