"""Column expressions for computing shares of a total and rounding ratios produced by a solver."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ROUNDING_TOLERANCE = 1e-9


def share_of_total(value: str, partition_cols: Sequence[str] = ()) -> Column:
    """Divide ``value`` by its window partition total, returning null if the total is 0.

    Intended for tables with one row per channel.
    """
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def round_ratio(value: str) -> Column:
    """Round to two decimals, ties away from zero. Values within 1e-9 of a tie count as ties."""
    return F.expr(f"round(({value}) + signum({value}) * {ROUNDING_TOLERANCE}, 2)")
