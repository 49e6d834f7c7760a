"""Incrementally refresh stored journeys and attribution shares as batches of touches arrive.

Each table consumes the log independently and checkpoints the last version it applied. An
interrupted run can therefore be restarted safely, and a table added later backfills automatically.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join, bloom_prefilter
from pathcredit.operators import gold, journeys, skew, spend
from pathcredit.operators.attribution import (
    SINGLE_TOUCH_MODELS,
    MODELS,
    heuristic_attribution,
    compute_shares_from_stored_counts,
)
from pathcredit.operators.running_tally import IncrementalCounts
from pathcredit.operators.tally import FIRST_TOUCH
from pathcredit.operators.touch_log import Change, TouchLog
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.warehouse import Warehouse


class JourneyStore:
    """A touch log (``touch_log`` by default) with its derived journeys and attribution shares.

    Each batch reads the history of its own users and writes only their journeys. Heavy users'
    journeys are also stored per day, and only the days affected by a batch are re-sorted.
    With ``in_parts``, the journey table uses the size-bounded rows of ``build_journey_parts``.
    ``feed`` identifies the producer that assigns batch numbers, since two feeds may use the same ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: str | None = None,
        in_parts: bool = False,
        log: TouchLog | None = None,
    ):
        self.warehouse = warehouse
        self.feed = feed
        self.log = log or gold.touch_log(warehouse)
        self.journeys = gold.journey_table(warehouse, in_parts)
        self.attribution = gold.shares(warehouse)
        self.days = warehouse.keyed(
            f"{self.journeys.name}_days", ["uid", "day", "piece"]
        )
        self._in_parts = in_parts

    def start(self, touches: DataFrame, source: str | None = None) -> Self:
        """Run the initial load of the log and its journeys, unless they already exist.

        ``source`` identifies the input. A warehouse with tables built from another log is rejected.
        """
        gold.require_source(self.warehouse, source or self.log.source)
        self.follow(self.log.start(touches, source))
        return self

    def deliver(self, touches: DataFrame, batch_no: int) -> int:
        """Append a batch to the log, upsert its users' journeys, and return its log version."""
        version = self.log.append(
            touches.drop("batch_no"), WriteProvenance(batch_no, self.feed)
        )
        self.follow(version)
        return version

    def withdraw(self, batch_no: int) -> DataFrame:
        """Roll back a batch, rebuild or delete its users' journeys, and return the removed touches."""
        version = self.log.withdraw(WriteProvenance(batch_no, self.feed))
        self.follow()
        return self.log.delivery(self.log.audit.at(version)).drop("date")

    def follow(self, version: int | None = None) -> None:
        """Apply all pending log changes up to ``version``, which defaults to the latest."""
        for change in self.log.changes(min(self._positions()), version):
            self._apply(change)

    def refresh_shares(self, version: int | None = None) -> DataFrame:
        """Upsert the first-touch and last-touch shares for each pending log change.

        If another job has advanced the journeys past a change, the log snapshot at that version
        is used instead.
        """
        for change in self.log.changes(
            self._shares_position(SINGLE_TOUCH_MODELS), version
        ):
            if self.log.position_of(self.journeys) == change.version:
                endpoints = gold.outcomes(self.journeys.read())
            else:
                endpoints = journeys.journey_ends(self.log.as_of(change.version))
            self._store_shares(
                heuristic_attribution(endpoints), change, SINGLE_TOUCH_MODELS
            )
        return self.attribution.read()

    def _positions(self) -> list[int]:
        has_heavy_users = Change(self.log, self.log.latest()).heavy
        tables = [self.journeys, self.days] if has_heavy_users else [self.journeys]
        return list(map(self.log.position_of, tables))

    def _apply(self, change: Change) -> None:
        if change.heavy and change.is_due(self.days):
            self._redo_days(change)
        if change.is_due(self.journeys):
            self._redo_journeys(change)

    def _redo_days(self, change: Change) -> None:
        pieces = journeys.daily_pieces(change.heavy_touches)
        if change.by_day:
            existing_pieces = null_safe_join(
                self.days.read(), change.heavy_days, ["uid", "day"], "left_semi"
            )
            self.days.upsert(pieces, existing_pieces, change.cause)
            self.days.compact_if_wasteful()
        else:
            self.days.load(pieces, change.cause)

    def _redo_journeys(self, change: Change) -> None:
        """Rebuild affected journeys from daily pieces for heavy users, and from touches for the rest."""
        light_touches = change.light_touches
        updates = (
            journeys.build_journey_parts(light_touches)
            if self._in_parts
            else journeys.user_journeys(light_touches)
        )
        if change.heavy:
            pieces = self.days.read()
            if change.by_day:
                pieces = pieces.where(
                    change.is_affected | ~skew.null_safe_isin("uid", change.by_day)
                )
            parts = journeys.daily_pieces_to_parts(pieces)
            updates = updates.unionByName(
                parts if self._in_parts else journeys.merge_journey_parts(parts)
            )
        if change.opens:
            return self.journeys.load(updates, change.cause)
        self.journeys.upsert(updates, self._stored_keys(change), change.cause)
        if self._in_parts:
            self.journeys.compact_if_wasteful()

    def _stored_keys(self, change: Change) -> DataFrame:
        """Return the affected users' existing journey keys, mostly derived from their touch history."""
        touch_counts = change.touches_before.groupBy("uid").count()
        if self._in_parts:
            last_part_sql = f"(count - 1) div {journeys.PART_TOUCHES} + 1"
            touch_counts = touch_counts.selectExpr(
                "uid", f"explode(sequence(1L, {last_part_sql})) AS part_no"
            )
        keys = touch_counts.select(self.journeys.key)
        if not change.by_day:
            return keys
        return keys.union(
            self.journeys.read().where(change.is_affected).select(keys.columns)
        )

    def _shares_position(self, models: Sequence[str]) -> int:
        """Return the latest log version for which the shares of all ``models`` are up to date."""
        position = self.log.position_of(self.attribution)
        if position < self.log.opening or set(models) <= set(
            self.attribution.latest().models
        ):
            return position
        return position - 1

    def _store_shares(
        self, shares: DataFrame, change: Change, models: Sequence[str]
    ) -> None:
        if (
            change.cause.withdrawn
            or self.log.position_of(self.attribution) < self.log.opening
        ):
            self.attribution.replace(
                shares, replace(change.cause, models=sorted(models))
            )
        else:
            gold.merge_shares(self.attribution, shares, change.cause, models)


class AttributionStore(JourneyStore):
    """A store of journey parts that also maintains the attribution shares of all three models.

    A new batch upserts the shares without deleting any rows. A rollback leaves the journeys and
    shares as if the batch had never been ingested.
    """

    def __init__(
        self, warehouse: Warehouse, feed: str | None = None, log: TouchLog | None = None
    ):
        super().__init__(warehouse, feed, in_parts=True, log=log)
        self.tally = IncrementalCounts(warehouse, self.log)

    def current_shares(self) -> DataFrame:
        """Compute all three models' shares for the current log, without stale keys from earlier upserts."""
        return compute_shares_from_stored_counts(self.tally.table.read())

    def credit_after(self, version: int) -> DataFrame:
        """Apply the log up to ``version`` and return the stored shares with attributed conversions.

        Raises ``ProvenanceError`` if another job has already advanced the shares, since they
        cannot be rewound.
        """
        shares_version = self.log.position_of(self.attribution)
        counts_version = max(self.log.position_of(self.tally.table), self.log.opening)
        merged_by_other_job = (
            shares_version > counts_version
            and self.attribution.latest().operation == "MERGE"
        )
        if shares_version > version or merged_by_other_job:
            raise ProvenanceError(
                f"another job has refreshed {self.attribution.name} to version {shares_version} of "
                f"{self.log.name}, so the reports for version {version} need a new warehouse"
            )
        self.follow(version)
        first_touch_counts = self.tally.table.read().where(
            F.col("measure") == FIRST_TOUCH
        )
        return spend.with_attributed_conversions(
            self.attribution.read(), first_touch_counts.agg(F.sum("total"))
        )

    def _positions(self) -> list[int]:
        counts_version = self.log.position_of(self.tally.table)
        return [*super()._positions(), counts_version, self._shares_position(MODELS)]

    def _apply(self, change: Change) -> None:
        super()._apply(change)
        self.tally.apply(change)
        if (
            self._shares_position(MODELS)
            < change.version
            == self.log.position_of(self.tally.table)
        ):
            self._store_shares(self.current_shares(), change, MODELS)


def build_rollback_report(removed_touches: DataFrame, parts: DataFrame) -> DataFrame:
    """Report the resulting journey of each user in a rolled-back batch, based on the rebuilt parts."""
    removed_counts = removed_touches.groupBy("uid").agg(
        F.count("*").alias("removed_touches")
    )
    summaries = journeys.summarize_journey_parts(
        bloom_prefilter(parts, removed_touches, ["uid"])
    )
    return null_safe_join(removed_counts, summaries, ["uid"], "left").selectExpr(
        "uid",
        "IF(touches IS NULL, 'deleted', 'rebuilt') AS action",
        "removed_touches",
        "coalesce(touches, 0) AS remaining_touches",
        "first_interaction",
        "last_interaction",
        "conversion",
    )


def describe_files(journeys: DataFrame) -> DataFrame:
    """Return the uid range and journey count for each data file of a stored table."""
    file_stats = journeys.groupBy("_metadata.file_path").agg(
        F.expr("min(uid) AS min_uid"),
        F.expr("max(uid) AS max_uid"),
        F.expr("count(*) AS journeys"),
    )
    file_no = F.row_number().over(Window.orderBy("min_uid")).alias("file_no")
    return file_stats.select(file_no, "min_uid", "max_uid", "journeys")
