"""Maintain stored counts incrementally as deliveries are added to or retracted from the log."""

from pyspark.sql import DataFrame

from pathcredit.functions.joins import null_safe_join
from pathcredit.operators.tally import (
    COUNT_KEY,
    sum_counts,
    get_daily_boundary_touches,
    tally,
    compute_count_delta,
)
from pathcredit.operators.touch_log import COLUMNS, Change, TouchLog
from pathcredit.sources.warehouse import Warehouse


class IncrementalCounts:
    """Aggregate counts for a touch log, plus the daily boundary touches of each heavy user.

    A delivery subtracts the previous counts of the affected journeys and adds their new counts. For
    heavy users only the affected days are read and sorted; the other days are represented by their
    boundary touches, regardless of how many touches they contain.
    """

    def __init__(self, warehouse: Warehouse, log: TouchLog):
        self.log = log
        self.table = warehouse.table(f"{log.name}_tally")
        self._borders = warehouse.table(f"{log.name}_day_borders")

    def follow(self, version: int | None = None) -> None:
        """Apply all pending log changes up to ``version``, which defaults to the latest."""
        for change in self.log.changes(self.log.position_of(self.table), version):
            self.apply(change)

    def apply(self, change: Change) -> None:
        """Apply the next change to the counts, skipping it if it has already been applied."""
        if not change.is_due(self.table):
            return
        if change.heavy and change.is_due(self._borders):
            boundary_touches = get_daily_boundary_touches(change.heavy_touches)
            if change.by_day:
                boundary_touches = boundary_touches.unionByName(
                    self._untouched_borders(change)
                )
            self._borders.replace(boundary_touches, change.cause)
        if change.opens:
            counts = tally(change.light_touches)
            if change.heavy:
                counts = sum_counts(counts.unionByName(tally(change.heavy_touches)))
        else:
            delta = compute_count_delta(self.surroundings(change), change.rows)
            if change.cause.withdrawn:
                delta = delta.selectExpr(*COUNT_KEY, "-total AS total")
            counts = sum_counts(self.table.read().unionByName(delta))
        self.table.replace(counts, change.cause)

    def surroundings(self, change: Change) -> DataFrame:
        """Return the touches outside a change that are needed to compute its transitions."""
        if not change.by_day:
            return change.history
        boundary_touches = self._untouched_borders(change).where(change.is_affected)
        return change.history.union(boundary_touches.select(*COLUMNS))

    def _untouched_borders(self, change: Change) -> DataFrame:
        return null_safe_join(
            self._borders.read(), change.heavy_days, ["uid", "day"], "left_anti"
        )
