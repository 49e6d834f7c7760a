"""Compute the counts for all three attribution models in one ordered pass over the touches.

A counts DataFrame has the columns ``measure``, ``origin``, ``target`` and ``total``:

* ``transition`` rows count the transitions from state ``origin`` to state ``target``;
* ``first_touch`` and ``last_touch`` rows count the converting journeys whose first or last
  channel is ``target``.

Its size depends only on the number of channels, and counts are additive across users. Streaming,
the weekly backfill and the bootstrap all rely on these properties.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.clock import day_number, utc_week
from pathcredit.functions.ordering import first_touch, last_touch
from pathcredit.functions.states import (
    START,
    terminal_state,
    path_states,
    path_transitions,
)
from pathcredit.operators.skew import KeySplit
from pathcredit.operators.timeline import (
    RunningAggregate,
    Timeline,
    first_before,
    is_last,
    last_before,
    next_after,
    sum_before,
    get_user_keys,
)
from pathcredit.sources.scratch import materialize

TRANSITION = "transition"
FIRST_TOUCH = "first_touch"
LAST_TOUCH = "last_touch"
COUNT_KEY = ("measure", "origin", "target")

# Each touch maps to a short path segment starting at the previous channel. The last touch also
# produces the terminal segment. Path strings are split into states only after identical segments
# have been aggregated.
_LATEST_CHANNEL_EXPR = "coalesce(channel, previous)"
_INCOMING_PATH_EXPR = (
    f"concat_ws('>', coalesce(substring_index(previous, '>', -1), '{START}'), channel)"
)
_TERMINAL_PATH_EXPR = (
    f"concat_ws('>', coalesce(substring_index({_LATEST_CHANNEL_EXPR}, '>', -1), '{START}>'), "
    f"{terminal_state('converted')})"
)
_CONVERTED_EXPR = "coalesce(conversion, flag) <=> 1"


def _build_entry_expr(measure: str, origin: str, target: str) -> str:
    return (
        f"named_struct('measure', '{measure}', 'origin', {origin}, 'target', {target})"
    )


_TRANSITION_ENTRY = _build_entry_expr(TRANSITION, "origin", "target")
_INCOMING_ENTRIES = path_transitions(_INCOMING_PATH_EXPR, _TRANSITION_ENTRY)
_TERMINAL_ENTRIES = f"""
    IF(converted IS NULL, array(), concat(
        {path_transitions(_TERMINAL_PATH_EXPR, _TRANSITION_ENTRY)},
        IF(converted, array({_build_entry_expr(FIRST_TOUCH, "string(NULL)", "opener")},
                            {_build_entry_expr(LAST_TOUCH, "string(NULL)", _LATEST_CHANNEL_EXPR)}), array())))"""
_ALL_ENTRIES = f"inline(concat({_INCOMING_ENTRIES}, {_TERMINAL_ENTRIES}))"


def tally(touches: DataFrame | KeySplit, by: Sequence[str] = ()) -> DataFrame:
    """Compute the counts for a touch log, building separate journeys for each ``by`` group."""
    timeline = Timeline(
        touches, [*(key for key in get_user_keys(touches) if key not in by), *by]
    )
    return _aggregate_step_counts(
        timeline.scan(**_running_journey_state(), closes=is_last()), by
    )


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts by key, dropping rows whose total is zero."""
    totals = counts.groupBy(*by, *COUNT_KEY).agg(F.expr("sum(total) AS total"))
    return totals.where("total != 0")


def count_before_and_after(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute the counts before and ``after`` appending a batch, in one ordered pass."""
    columns = ("uid", "time", "conversion", "channel")
    log = history.selectExpr(*columns, "true AS old").union(
        batch.selectExpr(*columns, "NULL")
    )
    old_channel = "IF(old, channel, NULL)"
    old_conversion = "IF(old, conversion, NULL)"
    old_state = {
        f"old_{name}": agg
        for name, agg in _running_journey_state(old_channel, old_conversion).items()
    }
    steps = Timeline(log, extra=["old"]).scan(
        **_running_journey_state(),
        **old_state,
        known=last_before("old"),
        closes=is_last(),
    )
    stack_expr = f"""stack(2,
        true, channel, conversion, previous, opener, flag, closes,
        false, {old_channel}, {old_conversion}, old_previous, old_opener, old_flag,
            closes AND (old OR known)
    ) AS (after, channel, conversion, previous, opener, flag, closes)"""
    return _aggregate_step_counts(steps.selectExpr(stack_expr), ["after"])


def compute_count_delta(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute the change in counts caused by appending ``batch`` to ``history``.

    The affected users' old journeys are subtracted and their new ones added, so a late-arriving
    touch replaces the transition between its neighbours. Unaffected users cancel out and are best
    filtered out of ``history``.
    """
    counts = count_before_and_after(history, batch)
    return counts.selectExpr(*COUNT_KEY, "IF(after, total, -total) AS total")


def get_daily_boundary_touches(touches: DataFrame) -> DataFrame:
    """Return the touches that other days can depend on, at most three per user and ``day``.

    These are the first and last touches with a channel and the last with a conversion flag. They
    can replace a full day's touches in :func:`compute_count_delta` if the batch does not affect
    that day.
    """
    touch = "struct(time, conversion, channel)"
    last_flagged = F.expr(
        f"max(struct(conversion IS NOT NULL, {touch} AS touch)).touch"
    )
    boundaries = F.array_distinct(
        F.array_compact(F.array(first_touch(), last_touch(), last_flagged))
    )
    days = touches.groupBy("uid", day_number("time").alias("day")).agg(
        boundaries.alias("borders")
    )
    return days.select("uid", "day", F.inline("borders"))


def weekly_cumulative_counts(touches: DataFrame) -> DataFrame:
    """Compute cumulative end-of-week counts for each ``week_start`` that has a touch.

    Touches without a timestamp are excluded. The log is sorted once, not once per week. A
    transition counts from its own week onward. A journey's end-of-week outcome counts until the
    week of the user's next touch.
    """
    timestamped = touches.where("time IS NOT NULL").withColumn("week", utc_week("time"))
    steps = Timeline(timestamped, extra=["week"]).scan(
        **_running_journey_state(), resumed=next_after("week")
    )
    step_counts = materialize(
        _count_steps(steps, ["week", "resumed"], "NOT resumed <=> week")
    )
    additions = step_counts.selectExpr("week", "total", _ALL_ENTRIES)
    retractions = step_counts.where("resumed > week").selectExpr(
        "resumed AS week", "-total AS total", f"inline({_TERMINAL_ENTRIES})"
    )
    week_window = Window.partitionBy(*COUNT_KEY).orderBy("week")
    intervals = sum_counts(additions.unionByName(retractions), ["week"]).select(
        *COUNT_KEY,
        "week",
        F.lead("week").over(week_window).alias("until"),
        F.sum("total").over(week_window).alias("total"),
        step_counts.agg(F.sort_array(F.collect_set("week"))).scalar().alias("weeks"),
    )
    start_pos = "array_position(weeks, week)"
    end_pos = "coalesce(array_position(weeks, until), size(weeks) + 1)"
    return intervals.where("total > 0").selectExpr(
        f"explode(slice(weeks, {start_pos}, {end_pos} - {start_pos})) AS week_start",
        *COUNT_KEY,
        "total",
    )


def state_transitions(touches: DataFrame) -> DataFrame:
    """Return each journey's transitions, numbered from 1, without building full paths."""
    output_exprs = (
        "uid",
        "step",
        "concat(origin, ' > ', target) AS transition",
        "1 AS cnt",
    )
    return _numbered_steps(touches, lambda steps: steps.selectExpr(*output_exprs))


def build_path_parts(touches: DataFrame, steps_per_part: int = 1000) -> DataFrame:
    """Build each journey's ``path`` string in numbered parts of up to ``steps_per_part`` steps.

    Each part starts with the last state of the previous part, so no transition is lost.
    """

    def aggregate_parts(steps: DataFrame) -> DataFrame:
        part_no = F.expr(f"(step - 1) div {steps_per_part} + 1 AS part_no")
        sorted_steps = F.expr(
            "sort_array(collect_list(struct(step, origin, target))) AS steps"
        )
        path = "concat_ws(' > ', steps[0].origin, steps.target) AS path"
        return (
            steps.groupBy("uid", part_no)
            .agg(sorted_steps)
            .selectExpr("uid", "part_no", path)
        )

    return _numbered_steps(touches, aggregate_parts)


def _numbered_steps(
    touches: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build (``uid``, ``step``, ``origin``, ``target``) rows and apply ``transform`` to them."""
    empty_state_expr = f"IF({_LATEST_CHANNEL_EXPR} IS NULL, '>', '')"
    terminal_expr = f"IF(closes, concat({empty_state_expr}, {terminal_state(_CONVERTED_EXPR)}), NULL)"
    segment_expr = f"concat_ws('>', {_INCOMING_PATH_EXPR}, {terminal_expr})"

    def explode_steps(df: DataFrame) -> DataFrame:
        return transform(
            df.selectExpr("uid", "taken", f"{path_states(segment_expr)} AS states")
            .selectExpr(
                "*", "posexplode(slice(states, 2, size(states))) AS (offset, target)"
            )
            .selectExpr(
                "uid",
                "taken + offset + 1 AS step",
                "states[offset] AS origin",
                "target",
            )
        )

    return Timeline(touches).scan_and(
        explode_steps,
        previous=last_before("channel"),
        flag=last_before("conversion"),
        taken=sum_before("array_size(split(channel, '>'))"),
        closes=is_last(),
    )


def _running_journey_state(
    channel: str = "channel", conversion: str = "conversion"
) -> dict[str, RunningAggregate]:
    return {
        "previous": last_before(channel),
        "opener": first_before(channel),
        "flag": last_before(conversion),
    }


def _aggregate_step_counts(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    return sum_counts(
        _count_steps(steps, by, "closes").selectExpr(*by, "total", _ALL_ENTRIES), by
    )


def _count_steps(steps: DataFrame, by: Sequence[str], is_last_expr: str) -> DataFrame:
    """Count identical steps. ``converted`` and ``opener`` are set only at the end of a journey."""
    converted = f"CASE WHEN {is_last_expr} THEN {_CONVERTED_EXPR} END"
    return steps.groupBy(
        *by,
        "previous",
        "channel",
        F.expr(f"{converted} AS converted"),
        F.expr(f"CASE WHEN {converted} THEN coalesce(opener, channel) END AS opener"),
    ).agg(F.expr("count(*) AS total"))
