"""Skew-tolerant window functions over each user's ordered rows.

Light keys use a regular window with one shuffle. Rows of heavy keys are range-partitioned on
their full sort order and split into bounded *chunks*, which separates even exact duplicates.
The same window runs on each chunk. State from other chunks (such as a count or the last channel
seen) is computed from one summary row per chunk and joined back.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.ordering import TOUCH_ORDER
from pathcredit.operators.skew import (
    KeySplit,
    get_heavy_key_threshold,
    split_heavy_keys,
)
from pathcredit.sources.scratch import materialize

CHUNK = "_leg"
POSITION = "_position"
TURN = "_turn"
MAX_BROADCAST_CHUNKS = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed per chunk and combined across a key's chunks."""

    # Computes the value within one chunk, which is the final result for an unchunked key.
    within: Callable[[WindowSpec], Column]
    # SQL aggregate that summarizes a whole chunk.
    summary: str
    # Computes a chunk's carry-over from the other chunks' summaries, ordered by the window.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the chunk-local value and the carry-over into the final result.
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(value: str) -> str:
    return f"IF(({value}) IS NULL, NULL, {POSITION})"


def last_before(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        within=lambda window: F.expr(f"last({value}, true)").over(
            _preceding_rows(window)
        ),
        summary=f"max_by({value}, {_position_if_not_null(value)})",
        carry=lambda summary, window: F.last(summary, True).over(
            _preceding_rows(window)
        ),
        combine=F.coalesce,
    )


def first_before(value: str) -> RunningAggregate:
    """Return an aggregate for the first non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        within=lambda window: F.expr(f"first({value}, true)").over(
            _preceding_rows(window)
        ),
        summary=f"min_by({value}, {_position_if_not_null(value)})",
        carry=lambda summary, window: F.first(summary, True).over(
            _preceding_rows(window)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def next_after(column: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value of ``column`` in the following rows."""
    return RunningAggregate(
        within=lambda window: F.expr(f"lead({column}) IGNORE NULLS").over(window),
        summary=f"min_by({column}, {_position_if_not_null(column)})",
        carry=lambda summary, window: F.last(summary, True).over(
            _preceding_rows(window.orderBy(F.desc(CHUNK)))
        ),
        combine=F.coalesce,
    )


def sum_before(value: str) -> RunningAggregate:
    """Return an aggregate for the sum of ``value`` over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        within=lambda window: F.zeroifnull(
            F.expr(f"sum({value})").over(_preceding_rows(window))
        ),
        summary=f"sum({value})",
        carry=lambda summary, window: F.zeroifnull(
            F.sum(summary).over(_preceding_rows(window))
        ),
        combine=lambda local, carry: local + carry,
    )


def last_n_before(column: str, count: int) -> RunningAggregate:
    """Return an aggregate for the last ``count`` non-null values of ``column`` in preceding rows.

    The array is ordered newest first and padded with nulls if there are fewer values.
    """

    def compute_local(window: WindowSpec) -> Column:
        lags = (
            F.expr(f"lag({column}, {offset + 1}) IGNORE NULLS")
            for offset in range(count)
        )
        return F.array(*(lag.over(window) for lag in lags))

    def compute_carry(summary: Column, window: WindowSpec) -> Column:
        tails = [summary]
        for _ in range(count):
            tails.append(
                F.last(F.when(summary.isNotNull(), tails[-1]), True).over(
                    _preceding_rows(window)
                )
            )
        return F.flatten(F.array_compact(F.array(*tails[1:])))

    def combine(local: Column, carry: Column) -> Column:
        num_local = sum(
            local[offset].isNotNull().cast("int") for offset in range(count)
        )
        values = (
            F.ifnull(local[offset], F.get(carry, offset - num_local))
            for offset in range(count)
        )
        return F.array(*values)

    non_null_values = (
        f"collect_list(IF({column} IS NULL, NULL, struct({POSITION}, {column})))"
    )
    tail = f"slice(sort_array({non_null_values}, false).{column}, 1, {count})"
    return RunningAggregate(
        compute_local, f"IF(count({column}) = 0, NULL, {tail})", compute_carry, combine
    )


def is_last() -> RunningAggregate:
    """Return an aggregate that flags the last row of each key."""
    return RunningAggregate(
        within=lambda window: F.expr("lead(true)").over(window).isNull(),
        summary="count(*)",
        carry=lambda summary, window: F.lead(summary).over(window).isNull(),
        combine=lambda local, carry: local & carry,
    )


def dense_rank(column: str) -> RunningAggregate:
    """Return an aggregate for the dense rank of ``column``, which must be the first sort key."""

    def compute_carry(summary: Column, window: WindowSpec) -> Column:
        spans_boundary = summary["lowest"] == F.lag(summary["highest"]).over(window)
        preceding_ranks = F.zeroifnull(
            F.sum(summary["ranks"]).over(_preceding_rows(window))
        )
        return (preceding_ranks - F.count_if(spans_boundary).over(window)).cast("int")

    # Aggregating over structs would re-sort every chunk, so nulls are handled separately.
    has_null = f"bool_or({column} IS NULL)"
    distinct_count = f"count(DISTINCT {column}) + int({has_null})"
    min_value = f"struct(IF({has_null}, NULL, min({column})) AS value)"
    return RunningAggregate(
        within=lambda window: F.dense_rank().over(window.orderBy(column)),
        summary=f"struct({distinct_count} ranks, {min_value} lowest, struct(max({column}) AS value) highest)",
        carry=compute_carry,
        combine=lambda local, carry: local + carry,
    )


def get_user_keys(touches: DataFrame | KeySplit) -> Sequence[str]:
    """Return ``uid`` plus any additional split keys, which are derived from it."""
    return touches.keys if isinstance(touches, KeySplit) else ["uid"]


class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, with ``extra`` passthrough columns.

    ``whole`` holds the rows of light keys. ``legs`` holds the chunked rows of heavy keys, or is
    None if there are none. Their ``CHUNK`` and ``POSITION`` columns increase with the sort order.
    """

    def __init__(
        self,
        rows: DataFrame | KeySplit,
        keys: Sequence[str] = ("uid",),
        order: Sequence[str] = TOUCH_ORDER,
        extra: Sequence[str] = (),
    ):
        self.keys = keys
        self.order = order
        split = rows if isinstance(rows, KeySplit) else split_heavy_keys(rows, keys)
        split = split.transform(lambda df: df.select(*keys, *order, *extra))
        self.whole = split.light
        self.legs = None
        if split.heavy is not None:
            # The square root keeps both the chunk size and the number of chunks per key small.
            spark = split.heavy.sparkSession
            chunk_size = max(
                get_heavy_key_threshold(spark), math.isqrt(split.heavy_rows)
            )
            num_chunks = math.ceil(split.heavy_rows / chunk_size)
            self._tasks = min(
                2 * num_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            self._few_legs = (
                split.listed is not None and num_chunks <= MAX_BROADCAST_CHUNKS
            )
            self.legs = self._cut(split.heavy, chunk_size)

    def scan(self, **columns: RunningAggregate) -> DataFrame:
        """Return all rows with an added column for each running aggregate."""
        return self.scan_and(lambda df: df, **columns)

    def scan_and(
        self, transform: Callable[[DataFrame], DataFrame], **columns: RunningAggregate
    ) -> DataFrame:
        """Run :meth:`scan`, then apply a per-key ``transform`` that reuses the window's shuffle."""
        light_df, heavy_df = self.scan_parts(**columns)
        if heavy_df is None:
            return transform(light_df)
        return transform(light_df).unionByName(
            transform(heavy_df.drop(TURN, CHUNK, POSITION))
        )

    def scan_parts(
        self, **columns: RunningAggregate
    ) -> tuple[DataFrame, DataFrame | None]:
        """Like :meth:`scan`, but return the results for light and heavy keys separately."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        light_df = self.whole.withColumns(
            {name: agg.within(window) for name, agg in columns.items()}
        )
        return light_df, None if self.legs is None else self._scan_legs(columns)

    def spread_legs(self) -> DataFrame:
        """Repartition the chunks round-robin, ready for grouping by ``TURN`` and ``CHUNK``.

        Adaptive query execution would otherwise coalesce them, as one key's rows compress well.
        """
        return self.legs.repartitionById(self._tasks, TURN)

    def _cut(self, rows: DataFrame, chunk_size: int) -> DataFrame:
        """Split rows into chunks, using the input partition ID as a tiebreaker for duplicates.

        Range boundaries are sampled, so the result is materialized to give every reader the same
        chunks.
        """
        sort_key = [*self.keys, *self.order]
        partitioned_df = (
            rows.withColumn("_source", F.spark_partition_id())
            .repartitionByRange(self._tasks, *sort_key, "_source")
            .sortWithinPartitions(*sort_key)
            .withColumn(POSITION, F.monotonically_increasing_id())
            .drop("_source")
        )
        # A position stores the partition ID in its upper bits and the row offset in the lower 33.
        row_offset = f"({POSITION} % {2**33})"
        chunk_index = f"{row_offset} div {chunk_size}"
        return materialize(partitioned_df).selectExpr(
            "*",
            f"{POSITION} - {row_offset} + {chunk_index} AS {CHUNK}",
            f"int({POSITION} div {2**33} + {chunk_index}) AS {TURN}",
        )

    def _scan_legs(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        chunk_keys = [CHUNK, *self.keys]
        summaries = self.legs.groupBy(*chunk_keys).agg(
            *(F.expr(f"{agg.summary} AS {name}") for name, agg in columns.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(CHUNK)
        carry_cols = {
            f"_{name}": agg.carry(F.expr(name), summary_window)
            for name, agg in columns.items()
        }
        carry_df = summaries.withColumns(carry_cols).drop(*columns)
        carry_df = F.broadcast(carry_df) if self._few_legs else carry_df.hint("merge")

        chunk_window = Window.partitionBy(TURN, *chunk_keys).orderBy(POSITION)
        local_cols = {name: agg.within(chunk_window) for name, agg in columns.items()}
        combined_cols = {
            name: agg.combine(F.expr(name), F.expr(f"_{name}"))
            for name, agg in columns.items()
        }
        joined_df = null_safe_join(
            self.spread_legs().withColumns(local_cols), carry_df, chunk_keys, "inner"
        )
        return joined_df.withColumns(combined_cols).drop(*carry_cols)
