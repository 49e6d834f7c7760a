"""Exact Markov chain metrics for walks that follow cycles until absorbed in Conversion or Null.

They come from the fundamental matrix ``N = (I - Q)^-1`` of the absorbing chain (Kemeny and Snell,
Finite Markov Chains, 1960). Chains within the size limits are solved in memory inside tasks.
Larger chains use the distributed :class:`~pathcredit.operators.large_chain.LargeChain` solver.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.shares import share_of_total
from pathcredit.functions.states import (
    CONVERSION,
    TERMINAL_STATES,
    NON_CONVERSION,
    RESERVED_STATES,
    START,
)
from pathcredit.operators import walks
from pathcredit.operators.chain import (
    shard_chains,
    max_chain_edges,
    pack_chains,
    solve_chains,
    transition_matrix,
)
from pathcredit.operators.large_chain import LargeChain, iter_value_batches
from pathcredit.operators.skew import split_heavy_keys
from pathcredit.operators.walks import MAX_DENSE_STATES
from pathcredit.sources.scratch import materialize

PAIRS_PER_TASK = 100_000
SOLVED_EDGES_PER_TASK = 1_000_000


def fits_dense_solver(counts: DataFrame, dense_states: int) -> bool:
    """Return whether a chain is within the state and edge limits for dense matrix inversion."""
    num_states, num_edges = counts.agg(
        F.count_distinct("start_state"), F.count("*")
    ).first()
    within_state_limit = num_states <= min(dense_states, MAX_DENSE_STATES)
    return within_state_limit and num_edges <= max_chain_edges(counts.sparkSession)


def absorption_probabilities(
    counts: DataFrame, dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Compute each state's conversion probability and expected number of steps to absorption."""
    counts = materialize(counts)
    if fits_dense_solver(counts, dense_states):
        schema = "state string, conversion_probability double, expected_steps double"
        return solve_chains(
            pack_chains(transition_matrix(counts)), walks.absorption, schema
        )
    return distributed_absorption_probabilities(counts)


def distributed_absorption_probabilities(counts: DataFrame) -> DataFrame:
    """Compute :func:`absorption_probabilities` from materialized counts in a distributed solve."""
    with LargeChain(counts) as chain:
        rewards = "posexplode(array(conversions / exits, outflow / exits)) AS (system, reward)"
        values = chain.solve(chain.states.selectExpr("state", rewards), systems=2)
    return values.groupBy("state").agg(
        F.expr("least(1, max(IF(system = 0, value, 0))) AS conversion_probability"),
        F.expr("max(IF(system = 1, value, 0)) AS expected_steps"),
    )


def exact_attribution(
    counts: DataFrame, channel_expr: str = "start_state", max_edges: int | None = None
) -> DataFrame:
    """Compute removal effects and shares, following cycles so channel names do not affect them.

    ``channel_expr`` is a SQL expression that maps a start state to its channel. Removing a channel
    removes all its states. Up to ``max_edges``, removals are distributed across tasks that each
    receive the whole chain; above that, the chain itself is distributed.
    """
    counts = materialize(counts.withColumn("channel", F.expr(channel_expr)))
    if max_edges is None:
        max_edges = max_chain_edges(counts.sparkSession)
    if counts.count() <= max_edges:
        return _with_attribution_shares(_solve_packed_removals(counts, ()), ())
    return _with_attribution_shares(_solve_distributed_removals(counts), ())


def exact_attribution_by_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`exact_attribution` for many small chains at once, one per ``by`` group."""
    return _with_attribution_shares(
        _solve_packed_removals(counts.selectExpr("*", "start_state AS channel"), by), by
    )


def pair_removal_effects(counts: DataFrame) -> DataFrame:
    """For each channel pair, compute the shares of converting walks that visit either and both.

    One solve per channel gives its hitting probability from every state. A walk reaches a channel
    either before the other one or through it, so pairs need no additional solve.
    """
    schema = "source string, goal string, hit double, reach double, worth double, baseline double"
    chains = pack_chains(transition_matrix(counts), extra=["total_transitions"])
    shards = shard_chains(
        chains, f"least(states, states * states / {2 * PAIRS_PER_TASK})"
    )
    arguments = ["edges.total_transitions", "shard", "shards"]
    channel_stats = "struct(hit, reach, worth)"
    pairs = (
        solve_chains(shards, walks.hitting_chances, schema, arguments=arguments)
        .groupBy(
            F.least("source", "goal").alias("channel_a"),
            F.greatest("source", "goal").alias("channel_b"),
        )
        .agg(
            F.expr(f"max(IF(goal < source, {channel_stats}, NULL)) AS a"),
            F.expr(f"max(IF(goal > source, {channel_stats}, NULL)) AS b"),
            F.expr("nullif(max(baseline), 0) AS baseline"),
        )
    )
    first_visits = (
        "(a.reach - b.reach * a.hit) * a.worth + (b.reach - a.reach * b.hit) * b.worth"
    )
    union_prob = f"least(baseline, greatest(0, ({first_visits}) / (1 - a.hit * b.hit)))"
    return pairs.selectExpr(
        "channel_a",
        "channel_b",
        f"{union_prob} / baseline AS joint_effect",
        f"greatest(0, a.reach * a.worth + b.reach * b.worth - {union_prob}) / baseline AS overlap",
    )


def conversion_horizon(
    counts: DataFrame, horizon: int = 20, dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Compute the converted, lost and undecided shares from each state after each step."""
    matrix = materialize(transition_matrix(counts))
    if not fits_dense_solver(matrix, dense_states):
        return _distributed_conversion_horizon(matrix, horizon)
    chains = pack_chains(matrix).withColumn("horizon", F.lit(horizon))
    schema = "state string, steps int, converted double, lost double, undecided double"
    return solve_chains(chains, walks.horizon, schema, arguments=["horizon"])


def _distributed_conversion_horizon(matrix: DataFrame, horizon: int) -> DataFrame:
    """Compute each step's shares as a weighted average of the successors' previous shares."""
    edges = matrix.where(
        ~F.col("start_state").isin(*TERMINAL_STATES)
    ).withColumnRenamed("end_state", "state")
    by_successor = split_heavy_keys(edges, ["state"])
    terminal_conditions = {
        "converted": f"state = '{CONVERSION}'",
        "lost": f"state = '{NON_CONVERSION}'",
        "undecided": "false",
    }
    averages = [
        F.expr(
            f"sum(transition_probability * coalesce({name}, double({condition}))) AS {name}"
        )
        for name, condition in terminal_conditions.items()
    ]
    initial_values = ("0 AS steps", "0d AS converted", "0d AS lost", "1d AS undecided")
    shares = [edges.selectExpr("start_state AS state", *initial_values).distinct()]
    for step in range(1, horizon + 1):
        joined = by_successor.join(shares[-1], "left", nulls_match=False).rows()
        step_shares = joined.groupBy("start_state", F.lit(step).alias("taken")).agg(
            *averages
        )
        shares.append(materialize(step_shares.toDF(*shares[0].columns)))
    return reduce(DataFrame.unionByName, shares).where("steps > 0")


def _solve_packed_removals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Solve all removals with one matrix inverse, sharding only chains too large to invert."""
    chains = pack_chains(
        transition_matrix(counts, by), by, extra=["total_transitions", "channel"]
    )
    num_shards = (
        f"size(array_distinct(edges.channel)) * (size(edges) / {SOLVED_EDGES_PER_TASK})"
    )
    shards = shard_chains(
        chains, f"IF(states <= {walks.MAX_DENSE_STATES}, 1, {num_shards})", by
    )
    schema = "channel string, baseline double, remaining double"
    arguments = ["edges.total_transitions", "edges.channel", "shard", "shards"]
    return solve_chains(shards, walks.removals, schema, by, arguments)


def _solve_distributed_removals(counts: DataFrame) -> DataFrame:
    """Solve one system per channel with its states removed. The last system is the full chain."""
    channel_map = counts.selectExpr("start_state AS state", "channel").distinct()
    results = channel_map.limit(0).selectExpr(
        "channel", "0d AS baseline", "0d AS remaining"
    )
    with LargeChain(counts) as chain:
        states = materialize(chain.states.join(channel_map, "state"))
        for batch in iter_value_batches(
            states.where(~F.col("channel").isin(*RESERVED_STATES)), "channel"
        ):
            removed_channels = F.lit([*batch, None])
            rewards = (
                states.select(
                    "*", F.posexplode(removed_channels).alias("system", "removed")
                )
                .where("NOT channel <=> removed")
                .selectExpr("state", "system", "conversions / exits AS reward")
            )
            start_values = chain.solve(rewards, len(batch) + 1).where(
                F.col("state") == START
            )
            baseline = (
                start_values.where(f"system = {len(batch)}").select("value").scalar()
            )
            results = results.unionByName(
                start_values.where(f"system < {len(batch)}").select(
                    removed_channels[F.col("system")].alias("channel"),
                    baseline.alias("baseline"),
                    F.col("value").alias("remaining"),
                )
            )
    return results


def _with_attribution_shares(removals: DataFrame, by: Sequence[str]) -> DataFrame:
    remaining = "least(baseline, greatest(remaining, 0))"
    return removals.selectExpr(
        *by,
        "channel",
        f"{remaining} AS probability_without",
        f"1 - try_divide({remaining}, baseline) AS removal_effect",
    ).withColumn("attribution_percent", share_of_total("removal_effect", by))
