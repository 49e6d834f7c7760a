"""Extract state transitions from stored journeys to fit a Markov chain without the touch log.

Journeys are stored whole or in parts. Transitions within a part come from its route. Transitions
between parts, from the start state and to the terminal state come from one narrow row per part,
so a heavy user's routes are never collected in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.states import (
    START,
    terminal_state,
    path_transitions,
    transition_array,
)


def transition_counts(stored: DataFrame) -> DataFrame:
    """Count transitions per state pair. Identical paths are aggregated before they are split."""
    if "path" in stored.columns:
        paths = stored.select("path")
    else:
        boundary_paths = _get_part_boundaries(stored).selectExpr(
            "explode(array(arrival, ending)) AS path"
        )
        paths = boundary_paths.union(stored.select("route"))
    transitions = path_transitions(
        "path", "named_struct('start_state', origin, 'end_state', target)"
    )
    return (
        paths.where("contains(path, '>')")
        .groupBy("path")
        .count()
        .selectExpr(f"inline({transitions})", "count")
        .groupBy("start_state", "end_state")
        .agg(F.sum("count").alias("total_transitions"))
    )


def state_transitions(stored: DataFrame) -> DataFrame:
    """Return one row per transition in each journey, numbered from 1."""
    if "path" in stored.columns:
        paths = stored.selectExpr("uid", "0L AS taken", "path")
    else:
        parts = null_safe_join(
            _get_part_boundaries(stored), stored, ["uid", "part_no"], "inner"
        )
        subpaths_expr = (
            "stack(3, before, arrival, before + 1, route, before + states, ending)"
        )
        paths = parts.selectExpr("uid", f"{subpaths_expr} AS (taken, path)")
    transitions = paths.selectExpr(
        "*", f"posexplode({transition_array('path')}) AS (offset, transition)"
    )
    return transitions.selectExpr(
        "uid", "taken + offset + 1 AS step", "transition", "1 AS cnt"
    )


def _get_part_boundaries(parts: DataFrame) -> DataFrame:
    """Return the boundary transitions and state counts of each part.

    ``arrival`` is the incoming transition and ``ending`` the terminal one, set only on the last part.
    ``states`` counts the part's own states and ``before`` those in all preceding parts.
    """
    user_window = Window.partitionBy("uid").orderBy("part_no")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_state = f"coalesce(substring_index(previous, '>', -1), '{START}')"
    last_state = f"coalesce(substring_index(nvl(last_interaction, previous), '>', -1), '{START}>')"
    window_cols = {
        "previous": F.last("last_interaction", True).over(preceding_window),
        "before": F.zeroifnull(F.sum("states").over(preceding_window)),
        "flag": F.last("conversion", True).over(user_window),
        "closes": F.lead("part_no").over(user_window).isNull(),
    }
    return (
        parts.withColumn("states", F.expr("coalesce(array_size(split(route, '>')), 0)"))
        .withColumns(window_cols)
        .selectExpr(
            "uid",
            "part_no",
            "before",
            "states",
            f"concat({previous_state}, '>', substring_index(first_interaction, '>', 1)) AS arrival",
            f"IF(closes, concat({last_state}, '>', {terminal_state('flag = 1')}), NULL) AS ending",
        )
    )
