"""Touch logs optimized for user lookups, with a change feed for derived tables.

Files are sorted by user and use small row groups and pages, with a Bloom filter on ``uid``. Looking
up a few users therefore reads only a few pages, regardless of the log's size.

A derived table records the log's ``source`` and the last version applied to it. It catches up by
applying each subsequent :class:`Change` in order, regardless of which job wrote it.
"""

import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.clock import NULL_DAY_SENTINEL, day_number, utc_date
from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.ordering import TOUCH_ORDER
from pathcredit.operators import skew
from pathcredit.sources.audit import WriteProvenance, ProvenanceError, AuditRecord
from pathcredit.sources.logs import LogTable
from pathcredit.sources.scratch import materialize
from pathcredit.sources.tables import Table

COLUMNS = ("uid", *TOUCH_ORDER)
# Maximum number of users to inline in a file-skipping filter. Larger lookups use only a join.
MAX_TRACKED_USERS = 512

_OPENING = "opening"


class TouchLog(LogTable):
    """A log that stores each touch's UTC ``date`` and tracks counts for its most frequent users.

    Counts are estimated from a sample of each batch. A user who exceeds the per-task threshold is
    permanently marked *heavy*. This affects only how their rows are processed, never the results.
    """

    sort_by = ("uid", "time")
    write_options = {
        "parquet.block.size": 32 << 20,
        "parquet.page.row.count.limit": 2048,
        "parquet.bloom.filter.enabled#uid": True,
        "parquet.bloom.filter.fpp#uid": 0.0001,
        "parquet.bloom.filter.max.bytes": 4 << 20,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number": 8,
    }

    @property
    def source(self) -> str | None:
        """The identifier that derived tables record for this log, or None if the log is empty."""
        return latest.source if (latest := self.latest()) else None

    def start(self, touches: DataFrame, source: str | None = None) -> int:
        """Write the initial load once and return its version. Rejects a mismatched ``source``."""
        if source is not None:
            self.require_source(source)
        return self.append(touches, WriteProvenance(request_id=_OPENING, source=source))

    def require_feed(self, feed: str | None) -> None:
        """Raise ``ProvenanceError`` if the log has numbered batches from a different feed."""
        is_other_feed = F.isnotnull("batch_no") & ~F.col("feed").eqNullSafe(feed)
        if conflict := self.audit.find(
            is_other_feed & (F.col("version") >= self.opening)
        ):
            raise ProvenanceError(
                f"{self.name} gets its deliveries from {conflict.feed or 'a batch job'}; "
                "delivering them by another route too would count their touches twice"
            )

    def position_of(self, table: Table) -> int:
        """Return the last log version applied to ``table``, or the one before the initial load."""
        table.require_source(self.source)
        return max(
            latest.log_version if (latest := table.latest()) else -1, self.opening - 1
        )

    def changes(self, after: int, until: int | None = None) -> Iterator["Change"]:
        """Iterate over appends and retractions in the version range (``after``, ``until``].

        ``until`` defaults to the latest version.
        """
        end_version = self.latest().version if until is None else until
        return (
            Change(self, self.audit.at(version))
            for version in range(after + 1, end_version + 1)
        )

    def provenance_of(self, table: Table) -> DataFrame:
        """Return a table's history joined with the log ``deliveries`` that each write reflects."""
        return table.history().join(
            self.deliveries(), ["source", "log_version"], "left"
        )

    def touches_of(self, users: DataFrame, df: DataFrame) -> DataFrame:
        """Filter an :meth:`as_of` snapshot to ``users``, which must be distinct and light."""
        users = users.select(
            F.col("uid").alias("wanted"), F.xxhash64("uid").alias("wanted_key")
        )
        if len(user_rows := users.take(MAX_TRACKED_USERS + 1)) <= MAX_TRACKED_USERS:
            uid_filter = skew.null_safe_isin("uid", [user.wanted for user in user_rows])
            return self._in_buckets_of(
                [user.wanted_key for user in user_rows], df
            ).where(uid_filter)
        return self._joined(df, users)

    def by_user(self, audit_record: AuditRecord, is_light: Column) -> skew.KeySplit:
        """Return light users' touches from the initial load, with the best keys to group them by."""
        return skew.KeySplit(["uid"], self.delivery(audit_record).where(is_light))

    def _in_buckets_of(self, keys: list[int], df: DataFrame) -> DataFrame:
        return df

    def _joined(self, df: DataFrame, users: DataFrame) -> DataFrame:
        return df.join(users, F.expr("uid <=> wanted"), "left_semi")

    def _described(
        self, df: DataFrame | None, provenance: WriteProvenance, anew: bool
    ) -> WriteProvenance:
        return self._with_users(df, provenance, anew)

    def _with_users(
        self, df: DataFrame | None, provenance: WriteProvenance, anew: bool
    ) -> WriteProvenance:
        """Return ``provenance`` with the next log version and frequent users updated from ``df``."""
        latest = self.latest()
        version = latest.version + 1 if latest else 0
        users = {
            user["uid"]: dict(user) for user in ([] if anew else latest.frequent_users)
        }
        threshold = skew.get_heavy_key_threshold(self.spark)
        for uid, touch_count in (
            {} if df is None else skew.estimate_frequent_values(df, "uid")
        ).items():
            user = users.setdefault(
                uid, {"uid": uid, "touches": 0, "heavy_since": None}
            )
            user["touches"] += touch_count
            if user["heavy_since"] is None and user["touches"] > threshold:
                user["heavy_since"] = version
        ranked_users = sorted(users.values(), key=_user_priority)
        source = (
            self.source or provenance.source or f"{self.name} {uuid.uuid4().hex[:12]}"
        )
        top_users = ranked_users[: skew.MAX_LISTED_KEYS]
        return replace(
            provenance, source=source, log_version=version, frequent_users=top_users
        )


class UserBucketedLog(TouchLog):
    """A touch log bucketed by user, so even large batches look up users without shuffling the log.

    Heavy users' touches are salted across all buckets and looked up by ``uid``.
    """

    bucket_by = ("user_key",)

    def by_user(self, audit_record: AuditRecord, is_light: Column) -> skew.KeySplit:
        """Add the bucket key to the grouping keys to avoid a shuffle: a light user has one bucket."""
        return skew.KeySplit(
            [*self.bucket_by, "uid"], self.as_of(audit_record.version).where(is_light)
        )

    def _arranged(self, df: DataFrame, provenance: WriteProvenance) -> DataFrame:
        salted_key = F.xxhash64("uid", "time", F.spark_partition_id())
        key = F.when(
            skew.null_safe_isin("uid", _get_heavy_users(provenance)), salted_key
        ).otherwise(F.xxhash64("uid"))
        keyed_df = df.withColumns({"date": utc_date("time"), "user_key": key})
        return keyed_df.repartition(self._buckets(), "user_key")

    def _in_buckets_of(self, keys: list[int], df: DataFrame) -> DataFrame:
        return df.where(
            f"user_key IN ({', '.join(f'{key}L' for key in keys) or 'NULL'})"
        )

    def _joined(self, df: DataFrame, users: DataFrame) -> DataFrame:
        # A plain equality on uid would add a join key that the table is not bucketed by.
        join_condition = F.expr(
            "user_key = wanted_key AND coalesce(uid = wanted, true)"
        )
        return df.join(users.hint("shuffle_hash"), join_condition, "left_semi")


class DatePartitionedLog(TouchLog):
    """A touch log partitioned by ``date``, so date filters read only the matching files.

    The layout does not depend on which users are heavy. Users are therefore counted after the
    write, from the stored ``uid`` column, and a batch of text files is parsed only once.
    """

    partition_by = ("date",)

    def _described(
        self, df: DataFrame | None, provenance: WriteProvenance, anew: bool
    ) -> WriteProvenance:
        return self._with_users(None, provenance, anew)

    def _completed(
        self, provenance: WriteProvenance, write_id: str, anew: bool
    ) -> WriteProvenance:
        folder = self.folder / self._partition_of(write_id)
        return self._with_users(
            self.spark.read.schema("uid string").parquet(folder), provenance, anew
        )

    def _arranged(self, df: DataFrame, provenance: WriteProvenance) -> DataFrame:
        dated_df = df.withColumn("date", utc_date("time")).hint("rebalance", "date")
        return dated_df.sortWithinPartitions("date", *self.sort_by)


class Change:
    """A batch appended to or retracted from a log, along with the affected users' history.

    Heavy users are aggregated by day, after which only the days affected by a batch need to be
    reread. ``by_day`` lists the users that are already aggregated this way.
    """

    def __init__(self, log: TouchLog, audit_record: AuditRecord):
        self.log = log
        self.write = audit_record
        self.version = audit_record.version
        self.cause = replace(audit_record.cause, files=None, frequent_users=None)
        self.opens = audit_record.version == log.opening
        self.heavy = _get_heavy_users(audit_record)
        self.by_day = _get_heavy_users(
            replace(audit_record.cause, log_version=audit_record.version - 1)
        )

    def is_due(self, table: Table) -> bool:
        """Return whether this change has yet to be applied to ``table``."""
        return self.log.position_of(table) < self.version

    @cached_property
    def is_heavy(self) -> Column:
        """Predicate matching the rows of heavy users."""
        return skew.null_safe_isin("uid", self.heavy)

    @cached_property
    def rows(self) -> DataFrame:
        """The touches appended or retracted by this change."""
        return self.log.delivery(self.write).select(*COLUMNS)

    @cached_property
    def heavy_days(self) -> DataFrame:
        """The distinct (``uid``, ``day``) pairs of heavy users in this batch.

        The size is bounded by the number of days and the length of the heavy user list.
        """
        days = self.rows.where(self.is_heavy).select(
            "uid", day_number("time").alias("day")
        )
        return F.broadcast(materialize(days.distinct()))

    @cached_property
    def is_affected(self) -> Column:
        """Predicate matching the ``by_day`` users that have touches in this change."""
        by_day_users = set(self.by_day)
        return skew.null_safe_isin(
            "uid", [uid for uid in self._heavy_extent[0] if uid in by_day_users]
        )

    @cached_property
    def history(self) -> DataFrame:
        """The affected users' other touches, limited to the affected days for ``by_day`` users.

        Light and heavy users are materialized separately, so each step reads only what it needs.
        """
        if self.opens:
            return self.rows.limit(0)
        return (
            self._light_history.union(self._heavy_history)
            if self.heavy
            else self._light_history
        )

    @property
    def light_touches(self) -> skew.KeySplit:
        """The light users' :attr:`history` with this change applied.

        If the heavy user list is full, this may include heavy users that did not fit in it.
        """
        all_heavy_tracked = len(self.heavy) < skew.MAX_LISTED_KEYS
        touches = self.rows.where(~self.is_heavy)
        if not self.opens:
            touches = self._after(self._light_history, touches)
        elif all_heavy_tracked:
            return self.log.by_user(self.write, ~self.is_heavy)
        return (
            skew.KeySplit(["uid"], touches)
            if all_heavy_tracked
            else skew.split_heavy_keys(touches, ["uid"])
        )

    @property
    def heavy_touches(self) -> DataFrame:
        """The heavy users' :attr:`history` with this change applied."""
        touches = self.rows.where(self.is_heavy)
        return touches if self.opens else self._after(self._heavy_history, touches)

    @property
    def touches_before(self) -> DataFrame:
        """The affected users' touches before this change, excluding ``by_day`` users."""
        history = (
            self.history if set(self.heavy) - set(self.by_day) else self._light_history
        )
        previous_touches = history.union(self.rows) if self.write.withdrawn else history
        return previous_touches.where(~skew.null_safe_isin("uid", self.by_day))

    def _after(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        return history if self.write.withdrawn else history.union(batch)

    @cached_property
    def _others(self) -> DataFrame:
        return self.log.as_of(self.version).where(
            F.col("write_id") != self.write.write_id
        )

    @cached_property
    def _light_history(self) -> DataFrame:
        users = self.rows.where(~self.is_heavy).select("uid").distinct()
        user_touches = self.log.touches_of(users, self._others.where(~self.is_heavy))
        return materialize(user_touches.select(*COLUMNS))

    @cached_property
    def _heavy_history(self) -> DataFrame:
        history_dfs = []
        if newly_heavy := list(set(self.heavy) - set(self.by_day)):
            history_dfs.append(
                self._others.where(skew.null_safe_isin("uid", newly_heavy))
            )
        if self.by_day:
            candidates = self._others.where(
                self.is_affected & _build_date_filter(self._heavy_extent[1])
            )
            candidates = candidates.withColumn("day", day_number("time"))
            history_dfs.append(
                null_safe_join(candidates, self.heavy_days, ["uid", "day"], "left_semi")
            )
        return materialize(
            reduce(DataFrame.union, (df.select(*COLUMNS) for df in history_dfs))
        )

    @cached_property
    def _heavy_extent(self) -> tuple[list[str | None], list[int]]:
        distinct_values = self.heavy_days.agg(
            F.collect_set(F.struct("uid")), F.collect_set("day")
        )
        users, days = distinct_values.first()
        return [user.uid for user in users], days


def _user_priority(user: dict) -> tuple:
    """Return a sort key that ranks heavy users first, so they stay in the bounded user list."""
    return user["heavy_since"] is None, user["heavy_since"] or 0, -user["touches"]


def _get_heavy_users(provenance: WriteProvenance) -> list[str | None]:
    heavy_since = {
        user["uid"]: user["heavy_since"] for user in provenance.frequent_users
    }
    return [
        uid
        for uid, version in heavy_since.items()
        if version is not None and version <= provenance.log_version
    ]


def _build_date_filter(days: list[int]) -> Column:
    """Build a filter on ``date`` that enables partition pruning and page skipping."""
    dates = ", ".join(
        f"date_from_unix_date({day})"
        for day in sorted(days)
        if day != NULL_DAY_SENTINEL
    )
    return F.expr(
        f"date IN ({dates or 'NULL'}) OR date IS NULL AND {NULL_DAY_SENTINEL in days}"
    )
