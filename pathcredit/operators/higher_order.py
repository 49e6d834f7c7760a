"""Higher-order Markov chains, and holdout evaluation for choosing the chain order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.states import (
    CONVERSION,
    NON_CONVERSION,
    START,
    terminal_state,
    path_states,
)
from pathcredit.operators.absorbing import exact_attribution
from pathcredit.operators.journeys import HELD_OUT
from pathcredit.operators.timeline import Timeline, is_last, last_before, last_n_before
from pathcredit.sources.scratch import materialize


def count_context_transitions(
    touches: DataFrame, memory: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count how often each ``state`` follows each ``context`` of ``memory`` preceding states.

    Short contexts are left-padded with Start. Counts are also grouped by ``group_cols``.
    """
    steps = Timeline(touches, extra=group_cols).scan(
        earlier=last_n_before("channel", memory),
        flag=last_before("conversion"),
        closes=is_last(),
    )
    end_state = F.expr(
        f"IF(closes, {terminal_state('coalesce(conversion, flag) = 1')}, NULL) AS end"
    )
    step_counts = steps.groupBy(*group_cols, "earlier", "channel", end_state).agg(
        F.expr("count(*) AS total")
    )

    history_sql = f"concat_ws('>', array_repeat('{START}', {memory}), reverse(earlier))"
    empty_channel_sql = "IF(end IS NOT NULL AND earlier[0] IS NULL, '', NULL)"
    path_sql = (
        f"concat_ws('>', {history_sql}, coalesce(channel, {empty_channel_sql}), end)"
    )
    return (
        step_counts.selectExpr(
            *group_cols,
            "total",
            f"size(split({history_sql}, '>')) AS known",
            f"{path_states(path_sql)} AS states",
        )
        .selectExpr("*", "posexplode(states) AS (place, state)")
        .where("place >= known")
        .withColumn("context", F.expr(f"slice(states, place + 1 - {memory}, {memory})"))
        .groupBy(*group_cols, "context", "state")
        .agg(F.expr("sum(total) AS total"))
    )


def second_order_attribution(
    touches: DataFrame, max_edges: int | None = None
) -> DataFrame:
    """Compute exact removal effects on the chain whose states are pairs of consecutive states."""

    def build_pair_state_sql(previous: str, current: str) -> str:
        return f"""CASE WHEN {current} IN ('{CONVERSION}', '{NON_CONVERSION}') THEN {current}
                        WHEN {previous} = '{START}' AND {current} = '{START}' THEN '{START}'
                        ELSE concat({previous}, '>', {current}) END"""

    counts = (
        count_context_transitions(touches, memory=2)
        .where(f"context[1] NOT IN ('{CONVERSION}', '{NON_CONVERSION}')")
        .selectExpr(
            f"{build_pair_state_sql('context[0]', 'context[1]')} AS start_state",
            f"{build_pair_state_sql('context[1]', 'state')} AS end_state",
            "total AS total_transitions",
        )
    )
    effects = exact_attribution(
        counts, "substring_index(start_state, '>', -1)", max_edges
    )
    return effects.drop("probability_without")


def evaluate_markov_orders(
    touches: DataFrame, max_order: int = 3, smoothing: float = 0.1
) -> DataFrame:
    """Compute the log loss on held-out users for smoothed chains of order 0 to ``max_order``.

    The touch log is sorted only once; lower-order counts are rolled up from the highest order.
    """
    flagged_touches = touches.withColumn("held_out", F.expr(HELD_OUT))
    max_order_counts = materialize(
        count_context_transitions(flagged_touches, max_order, ["held_out"])
    )
    truncated_context = F.expr(
        f"slice(context, {max_order + 1} - chain_order, chain_order) AS context"
    )
    context_window = Window.partitionBy("chain_order", "context")
    counts = (
        max_order_counts.selectExpr(
            "*", f"explode(sequence(0, {max_order})) AS chain_order"
        )
        .groupBy("chain_order", truncated_context, "state")
        .agg(
            F.expr("sum(IF(held_out, 0, total)) AS trained"),
            F.expr("sum(IF(held_out, total, 0)) AS tested"),
        )
        .withColumns(
            {
                "in_context": F.sum("trained").over(context_window),
                "first_state": F.min("state").over(context_window),
                "outcomes": max_order_counts.agg(F.count_distinct("state")).scalar(),
            }
        )
    )
    probability_sql = (
        f"(trained + {smoothing}d) / (in_context + {smoothing}d * outcomes)"
    )
    scores = counts.groupBy("chain_order").agg(
        F.expr("count_if(in_context > 0 AND state = first_state) AS contexts"),
        F.expr("sum(tested) AS held_out_transitions"),
        F.expr(
            f"try_divide(sum(-tested * ln({probability_sql})), sum(tested)) AS log_loss"
        ),
    )
    orders = touches.sparkSession.range(0, max_order + 1, 1, 1).selectExpr(
        "int(id) AS chain_order"
    )
    all_order_scores = orders.join(scores, "chain_order", "left")
    return all_order_scores.fillna(0, ["contexts", "held_out_transitions"])
