"""Distributed linear solver for Markov chains that are too large for a single task.

Edges and vectors remain DataFrames. A matrix-vector product is a join followed by an aggregation,
and only scalars such as dot products are collected to the driver. Self-loops are eliminated first,
which shortens the random walks and so reduces the number of iterations.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pathcredit.functions.states import CONVERSION, TERMINAL_STATES
from pathcredit.operators.skew import KeySplit, join_lookup, split_heavy_keys
from pathcredit.sources.scratch import materialize

SYSTEMS_PER_SOLVE = 32
# A residual is accepted up to TOLERANCE + ROUNDING_NOISE * the magnitude of the solution.
TOLERANCE = 1e-12
ROUNDING_NOISE = 1e-14
MAX_ITERATIONS = 100
MAX_RESTARTS = 10
MAX_PUSHES = 16
MAX_BROADCAST_ROWS = 500_000

# Push condition: the probability mass has not returned to its source, and is too large to ignore
# relative to the traffic of its current state.
_MOVES = "state != source AND mass * stake > traffic"


class LargeChain:
    """An absorbing chain defined by ``start_state``, ``end_state`` and ``total_transitions``.

    ``states`` has one row per transient state, with counts of all outgoing transitions
    (``outflow``), transitions to a different state (``exits``) and transitions to Conversion
    (``conversions``). With ``backwards``, the links point from each state to its predecessors.
    Use it as a context manager so that any cached links are unpersisted.
    """

    def __init__(self, counts: DataFrame, backwards: bool = False):
        edges = counts.where(~F.col("start_state").isin(*TERMINAL_STATES)).selectExpr(
            "start_state AS state", "end_state AS next", "total_transitions AS total"
        )
        self.states = materialize(
            edges.groupBy("state").agg(
                F.expr("sum(total) AS outflow"),
                F.expr("sum(IF(next = state, 0, total)) AS exits"),
                F.expr(f"sum(IF(next = '{CONVERSION}', total, 0)) AS conversions"),
            )
        )
        transient_edges = edges.where("next != state").where(
            ~F.col("next").isin(*TERMINAL_STATES)
        )
        if backwards:
            transient_edges = transient_edges.selectExpr(
                "next AS state", "state AS next", "total"
            )
        self.links = materialize(
            join_lookup(
                transient_edges, self.states, ["state"], "inner", nulls_match=False
            ).selectExpr("state", "next", "total / exits AS weight")
        )
        self._vector_rows = 0
        self._by_next: KeySplit | None = None

    def __enter__(self) -> "LargeChain":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._by_next is not None:
            self._by_next.light.unpersist()

    def solve(
        self, rewards: DataFrame, systems: int, tolerance: float = TOLERANCE
    ) -> DataFrame:
        """Compute the expected total reward (``value``) from each state, for several systems at once.

        ``rewards`` has a ``reward`` per ``state`` and zero-based ``system``, which is earned on
        every visit to the state. A state without a row is excluded from that system.

        With a ``source`` column, a system has one reward vector for each of any number of sources.
        These share their step sizes, and a state without a row earns 0 and is stored once reached.

        Solves ``value = reward + links @ value`` with BiCGSTAB (van der Vorst, 1992). Fixed-point
        iteration would need as many steps as the longest walk, which a single bot can push into
        the millions. The true residual is checked before the result is accepted.
        """
        key_cols = _get_key_columns(rewards)
        vectors = materialize(
            rewards.selectExpr(*key_cols, "reward", "0d AS x", "reward AS r")
        )
        self._vector_rows = vectors.count()
        for _ in range(MAX_RESTARTS):
            vectors = self._iterate(vectors, systems, tolerance / 2)
            vectors, (residual_norm, solution_norm) = self._multiply(
                vectors,
                "x",
                systems,
                ("max", "abs(reward - product)"),
                ("max", "abs(x)"),
            )
            if (residual_norm <= tolerance + ROUNDING_NOISE * solution_norm).all():
                return vectors.selectExpr(*key_cols, "x AS value")
            vectors = vectors.selectExpr(
                *key_cols, "reward", "x", "reward - product AS r"
            )
        raise ArithmeticError("the chain's linear system did not converge")

    def escape_chances(
        self, prior_visit_bounds: DataFrame, tolerance: float
    ) -> DataFrame:
        """Compute the probability (``escape``) that a walk leaving each state never returns to it.

        The result overestimates by a relative error of at most ``tolerance``. The ``value`` column
        of ``prior_visit_bounds`` is an upper bound on the number of states visited before each state.

        The probability mass leaving each state is pushed along the links (Andersen, Chung and Lang,
        2006). How much residual mass could still return is bounded by its share of the traffic at
        its current state, so only mass above the threshold share is propagated. Few sources can
        exceed that share at any one state, which keeps the work proportional to the number of
        links, even at hubs. Sources that do not converge are solved exactly in a single batch.
        """
        source_scales = self.states.join(prior_visit_bounds, "state").selectExpr(
            "state AS source", f"exits * value / {tolerance} AS stake"
        )
        traffic = self.states.selectExpr("state AS next", "exits AS traffic")
        links = materialize(self._links_with(traffic, traffic.count()))
        outgoing = split_heavy_keys(links, ["state"])
        initial_masses = outgoing.rows().selectExpr(
            "state AS source", "next AS state", "traffic", "weight AS mass"
        )
        masses = materialize(
            join_lookup(initial_masses, source_scales, ["source"], "inner")
        )
        for _ in range(MAX_PUSHES):
            if masses.where(_MOVES).isEmpty():
                break
            masses = materialize(_propagate_mass(masses, outgoing))

        bounds = self.states.selectExpr("state", "1d AS escape")
        bounds = bounds.union(
            masses.where("state = source").selectExpr("state", "1 - mass")
        )
        unconverged_sources = masses.where(_MOVES).select("source")
        if not unconverged_sources.isEmpty():
            bounds = bounds.union(self._exact_escapes(unconverged_sources.distinct()))
        return bounds.groupBy("state").agg(F.expr("min(escape) AS escape"))

    def _links_with(self, values: DataFrame, rows: int) -> DataFrame:
        """Join the links to ``values`` on ``next``, shuffling the links at most once."""
        if rows <= MAX_BROADCAST_ROWS:
            return self.links.join(F.broadcast(values), "next")
        if self._by_next is None:
            split = split_heavy_keys(self.links, ["next"])
            self._by_next = replace(
                split, light=split.light.repartition("next").persist()
            )
        return self._by_next.join(values, "inner", nulls_match=False).rows()

    def _exact_escapes(self, sources: DataFrame) -> DataFrame:
        """Compute each source's escape probability as 1 / its expected visits when starting there."""
        rewards = sources.selectExpr(
            "source AS state", "0 AS system", "source", "1d AS reward"
        )
        expected_visits = self.solve(rewards, systems=1).where("state = source")
        return expected_visits.selectExpr("state", "1 / value AS escape")

    def _iterate(self, vectors: DataFrame, systems: int, tolerance: float) -> DataFrame:
        """Run BiCGSTAB on ``x`` to bring its residual ``r`` within tolerance, skipping converged systems."""
        shadow_residual = f"(0.5d + pmod(xxhash64({', '.join(_get_key_columns(vectors))}), 1024) / 1024)"
        vectors = vectors.selectExpr("*", "r AS p")
        x, r, p, v, product = map(F.col, ("x", "r", "p", "v", "product"))
        dot_products = (
            f"{shadow_residual} * r",
            f"{shadow_residual} * product",
            "r * product",
            "product * product",
        )
        sums = [("sum", term) for term in dot_products]
        for _ in range(MAX_ITERATIONS):
            vectors, (residual_norm, rho, shadow_v, _, _) = self._multiply(
                vectors, "p", systems, ("max", "abs(r)"), *sums
            )
            if not (active := residual_norm > tolerance).any():
                break
            alpha = _divide_per_system(rho * active, shadow_v)
            vectors = vectors.withColumns(
                {"x": x + alpha * p, "r": r - alpha * product, "v": product}
            )

            vectors, (residual_norm, _, shadow_t, r_t, t_t) = self._multiply(
                vectors, "r", systems, ("max", "abs(r)"), *sums
            )
            if not (active := residual_norm > tolerance).any():
                break
            omega = _divide_per_system(r_t * active, t_t)
            beta = _divide_per_system(-shadow_t * active, shadow_v)
            residual = r - omega * product
            vectors = vectors.withColumns(
                {
                    "x": x + omega * r,
                    "r": residual,
                    "p": residual + beta * (p - omega * v),
                }
            )
        return vectors

    def _multiply(
        self,
        vectors: DataFrame,
        column: str,
        systems: int,
        *aggregates: tuple[str, str],
    ) -> tuple[DataFrame, np.ndarray]:
        """Materialize the vectors with ``product = column - links @ column``.

        The same job computes each ``(function, term)`` aggregate per system as an observed metric.
        """
        vectors = vectors.withColumn("product", F.expr(column))
        key_cols = _get_key_columns(vectors)
        next_values = vectors.selectExpr(
            "state AS next", *key_cols[1:], "product AS ahead"
        )
        joined_links = self._links_with(next_values, self._vector_rows)
        terms = vectors.unionByName(
            joined_links.selectExpr(*key_cols, "-weight * ahead AS product"),
            allowMissingColumns=True,
        )
        summed = terms.groupBy(*key_cols).agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in vectors.columns[len(key_cols) :]
            )
        )
        summed = (
            summed.fillna(0.0)
            if "source" in key_cols
            else summed.where("reward IS NOT NULL")
        )
        observation = Observation()
        metrics = [
            F.expr(f"{function}(IF(system = {system}, {term}, 0))").alias(
                f"{index} {system}"
            )
            for index, (function, term) in enumerate(aggregates)
            for system in range(systems)
        ]
        materialized = materialize(
            summed.observe(observation, F.count("*").alias("rows"), *metrics)
        )
        self._vector_rows, *values = observation.get.values()
        return materialized, np.array([value or 0.0 for value in values]).reshape(
            -1, systems
        )


def iter_value_batches(rows: DataFrame, column: str) -> Iterator[list]:
    """Yield a column's distinct values in ascending order, in batches of up to ``SYSTEMS_PER_SOLVE``."""
    remaining = rows = materialize(rows.select(column).distinct())
    while batch := [
        row[0] for row in remaining.orderBy(column).take(SYSTEMS_PER_SOLVE)
    ]:
        yield batch
        remaining = rows.where(F.col(column) > batch[-1])


def _get_key_columns(vectors: DataFrame) -> list[str]:
    return [name for name in ("state", "system", "source") if name in vectors.columns]


def _propagate_mass(masses: DataFrame, outgoing: KeySplit) -> DataFrame:
    """Propagate probability mass one hop, keeping only the returned mass for converged sources.

    Hub states use a broadcast join while their mass rows are few enough, and a salted join otherwise.
    """
    active_masses = masses.where(_MOVES).drop("traffic")
    if (
        outgoing.listed is not None
        and active_masses.where(outgoing.listed).count() > MAX_BROADCAST_ROWS
    ):
        outgoing = replace(outgoing, listed=None)
    joined_links = outgoing.join(active_masses, "inner", nulls_match=False).rows()
    propagated_masses = joined_links.withColumns(
        {"state": F.col("next"), "mass": F.expr("mass * weight")}
    )
    residual_masses = masses.where(f"state != source AND NOT ({_MOVES})")
    unconverged_sources = active_masses.select("source").distinct()
    return (
        propagated_masses.select(*masses.columns)
        .unionByName(masses.where("state = source"))
        .unionByName(
            _filter_by_sources(residual_masses, materialize(unconverged_sources))
        )
        .groupBy("source", "stake", "state", "traffic")
        .agg(F.expr("sum(mass) AS mass"))
    )


def _filter_by_sources(masses: DataFrame, sources: DataFrame) -> DataFrame:
    if sources.count() <= MAX_BROADCAST_ROWS:
        return masses.join(F.broadcast(sources), "source", "left_semi")
    return join_lookup(masses, sources, ["source"], "left_semi", nulls_match=False)


def _divide_per_system(numerators: np.ndarray, denominators: np.ndarray) -> Column:
    """Return the quotient for each row's system, or 0 where the denominator is 0."""
    zeros = np.zeros_like(numerators)
    quotients = np.divide(numerators, denominators, out=zeros, where=denominators != 0)
    return F.lit(quotients.tolist())[F.col("system")]
