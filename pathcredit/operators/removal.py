"""Markov attribution by removal effect, computed on an acyclic approximation of the chain.

A depth-first search from Start visits successors in descending order of name and drops every
back edge. The result is a DAG whose probability of reaching Conversion is a lower bound on the
true probability. :mod:`pathcredit.operators.absorbing` accounts for the cycles instead.

Each search is sequential, so Spark parallelizes across chains and removal scenarios.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.shares import round_ratio, share_of_total
from pathcredit.functions.states import (
    CONVERSION,
    NON_CONVERSION,
    RESERVED_STATES,
    START,
)
from pathcredit.operators.chain import (
    shard_chains,
    pack_chains,
    solve_chains,
    validate_transition_matrix,
)

MARKOV_CHAIN = "markov_chain"
EDGE_VISITS_PER_TASK = 20_000_000


def conversion_probability(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the conversion probability of the full chain (null channel) and with each channel removed."""
    return _solve_removal_scenarios(matrix, by).drop("baseline")


def removal_effects(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the relative drop in conversion probability when each channel is removed.

    The effect is rounded to two decimals, and may be negative because a removal changes which
    back edges are dropped.
    """
    removal_effect = round_ratio(
        "try_divide(baseline - conversion_probability, baseline)"
    )
    return (
        _solve_removal_scenarios(matrix, by)
        .where("removed_channel IS NOT NULL")
        .select(
            *by,
            F.expr("removed_channel AS channel"),
            removal_effect.alias("removal_effect"),
        )
    )


def markov_attribution(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalize each channel's rounded removal effect to a two-decimal share of the total.

    Effects are summed as integer hundredths so that the shares do not depend on row order.
    """
    effects = removal_effects(validate_transition_matrix(matrix, by), by).withColumn(
        "hundredths", F.expr("bigint(round(removal_effect * 100))")
    )
    return effects.select(
        *by,
        F.lit(MARKOV_CHAIN).alias("attribution_model"),
        "channel",
        F.round(share_of_total("hundredths", by), 2).alias("attribution_percent"),
    )


def _solve_removal_scenarios(matrix: DataFrame, by: Sequence[str]) -> DataFrame:
    task_count_sql = f"states * size(edges) / {EDGE_VISITS_PER_TASK}"
    shards = shard_chains(pack_chains(matrix, by), task_count_sql, by)
    schema = "removed_channel string, conversion_probability double, baseline double"
    return solve_chains(shards, _solve_removals, schema, by, ["shard", "shards"])


def _solve_removals(
    origins: np.ndarray,
    targets: np.ndarray,
    chances: np.ndarray,
    shard: int,
    shards: int,
) -> list[tuple]:
    successors: dict[str, list[tuple[str, float]]] = {}
    for origin, target, transition_prob in zip(
        origins.tolist(), targets.tolist(), chances.tolist()
    ):
        successors.setdefault(origin, []).append((target, transition_prob))
    removals = [None, *(state for state in successors if state not in RESERVED_STATES)]
    baseline = _start_conversion_probability(successors, None)
    return [
        (removed, _start_conversion_probability(successors, removed), baseline)
        for removed in removals[shard::shards]
    ]


def _start_conversion_probability(
    successors: dict[str, list[tuple[str, float]]], removed: str | None
) -> float:
    """Compute the conversion probability from Start with an iterative depth-first search.

    A state's probability stays 0 until all its successors are summed, so back edges add nothing.
    """
    conversion_probs = {removed: 0.0, START: 0.0, NON_CONVERSION: 0.0, CONVERSION: 1.0}
    state = START
    pending_edges = iter(successors.get(START, ()))
    total = 0.0
    stack = []
    while True:
        for target, transition_prob in pending_edges:
            if target not in conversion_probs:
                conversion_probs[target] = 0.0
                stack.append((state, pending_edges, total, transition_prob))
                state = target
                pending_edges = iter(successors.get(target, ()))
                total = 0.0
                break
            total += transition_prob * conversion_probs[target]
        else:
            if not stack:
                return total
            successor_prob = conversion_probs[state] = total
            state, pending_edges, total, transition_prob = stack.pop()
            total += transition_prob * successor_prob
