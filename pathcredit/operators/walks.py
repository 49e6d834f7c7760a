"""NumPy routines that :mod:`pathcredit.operators.absorbing` runs on a packed chain in each task.

Each public function takes the chain's start states, end states and probabilities and returns rows.
"""

from collections.abc import Sequence

import numpy as np

from pathcredit.functions.states import (
    CONVERSION,
    TERMINAL_STATES,
    NON_CONVERSION,
    RESERVED_STATES,
    START,
)

# Inverting the matrix for this many states takes 72 MB and a few seconds.
MAX_DENSE_STATES = 3000
TOLERANCE = 1e-13
MAX_SEARCH_DIRECTIONS = 100
MAX_ITERATIONS = 10_000


class _AbsorbingChain:
    """A Markov chain with indexed states: transient states first, then the two absorbing states."""

    def __init__(self, origins: np.ndarray, targets: np.ndarray, chances: np.ndarray):
        self.moving = ~np.isin(origins, TERMINAL_STATES)
        self.states = sorted({START, *origins, *targets}.difference(TERMINAL_STATES))
        self.number = {
            state: i
            for i, state in enumerate([*self.states, CONVERSION, NON_CONVERSION])
        }
        self.start = self.number[START]
        self.origins = self.numbers(origins[self.moving])
        self.targets = self.numbers(targets[self.moving])
        self.chances = chances[self.moving]

    def numbers(self, states: Sequence[str]) -> np.ndarray:
        return np.array([self.number[state] for state in states], dtype=int)

    def step_back(
        self, values: np.ndarray, terminal_values: tuple[float, float]
    ) -> np.ndarray:
        """Return the expected value after one transition from each transient state."""
        weighted_values = (
            self.chances * np.append(values, terminal_values)[self.targets]
        )
        return np.bincount(self.origins, weighted_values, len(self.states))


class _DenseSolver(_AbsorbingChain):
    """Direct solver for small chains.

    ``visits`` is the fundamental matrix and ``worth`` is each state's conversion probability.
    """

    def __init__(self, *edges: np.ndarray):
        super().__init__(*edges)
        size = len(self.states)
        transitions = np.zeros((size, size + 2))
        transitions[self.origins, self.targets] = self.chances
        self.visits = np.linalg.inv(np.eye(size) - transitions[:, :size])
        # Set states that cannot reach Conversion to exactly 0 to avoid floating-point noise.
        can_convert = np.zeros(size, dtype=bool)
        while (
            (reached := self.step_back(can_convert, (1, 0)) > 0) != can_convert
        ).any():
            can_convert = reached
        self.worth = np.where(
            can_convert, np.clip(self.visits @ transitions[:, size], 0, 1), 0.0
        )

    def collected(self, rewards: np.ndarray) -> np.ndarray:
        """Return the expected total reward from each state, given per-visit ``rewards``."""
        return self.visits @ rewards

    def chance_without(self, states: Sequence[str]) -> float:
        """Return the probability of converting from Start without visiting any of ``states``."""
        removed = self.numbers(states)
        weights = np.linalg.solve(
            self.visits[np.ix_(removed, removed)], self.worth[removed]
        )
        return float(
            self.worth[self.start] - self.visits[self.start, removed] @ weights
        )


class _SparseSolver(_AbsorbingChain):
    """Generalised conjugate residual (GCR) solver for chains too large to invert.

    States are weighted by their outgoing transition counts. A state's inflow never exceeds its
    outflow, so under that weighting every iteration reduces the residual.
    """

    def __init__(self, *edges: np.ndarray, counts: np.ndarray):
        super().__init__(*edges)
        self.traffic = np.bincount(self.origins, counts[self.moving], len(self.states))

    def chance_without(self, states: Sequence[str]) -> float:
        """Return the probability of converting from Start without visiting any of ``states``."""
        allowed = np.ones(len(self.states))
        allowed[self.numbers(states)] = 0
        one_step_probs = allowed * self.step_back(0 * allowed, (1, 0))
        return float(self.collected(one_step_probs, allowed)[self.start])

    def collected(
        self, rewards: np.ndarray, allowed: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the expected total reward from each state until leaving the ``allowed`` states."""
        values = np.zeros(len(rewards))
        residual = rewards
        basis = []
        for _ in range(MAX_ITERATIONS):
            if np.abs(residual).max() <= TOLERANCE:
                return values
            direction = residual.copy()
            matvec = residual - allowed * self.step_back(residual, (0, 0))
            for prev_direction, prev_matvec in basis:
                projection = (self.traffic * matvec) @ prev_matvec
                direction -= projection * prev_direction
                matvec -= projection * prev_matvec
            norm = np.sqrt((self.traffic * matvec) @ matvec)
            basis = [*basis[-MAX_SEARCH_DIRECTIONS:], (direction / norm, matvec / norm)]
            step = (self.traffic * residual) @ matvec / norm**2
            values = values + step * direction
            residual = residual - step * matvec
        raise ArithmeticError("the chain's linear system did not converge")


def _create_solver(
    *edges: np.ndarray, counts: np.ndarray
) -> _DenseSolver | _SparseSolver:
    use_dense = len(set(edges[0])) <= MAX_DENSE_STATES
    return _DenseSolver(*edges) if use_dense else _SparseSolver(*edges, counts=counts)


def absorption(*edges: np.ndarray) -> list[tuple]:
    """Return each transient state's conversion probability and expected steps to absorption."""
    solver = _DenseSolver(*edges)
    return list(
        zip(solver.states, solver.worth.tolist(), solver.visits.sum(axis=1).tolist())
    )


def removals(
    origins: np.ndarray,
    targets: np.ndarray,
    chances: np.ndarray,
    counts: np.ndarray,
    channels: np.ndarray,
    shard: int,
    shards: int,
) -> list[tuple]:
    """Return the conversion probability with and without each channel's states, for one shard."""
    channel_by_state = dict(zip(origins, channels))
    solver = _create_solver(origins, targets, chances, counts=counts)
    states_by_channel: dict[str, list[str]] = {}
    for state, channel in channel_by_state.items():
        if channel not in RESERVED_STATES:
            states_by_channel.setdefault(channel, []).append(state)
    baseline = solver.chance_without([])
    shard_channels = list(states_by_channel)[shard::shards]
    return [
        (channel, baseline, solver.chance_without(states_by_channel[channel]))
        for channel in shard_channels
    ]


def hitting_chances(
    origins: np.ndarray,
    targets: np.ndarray,
    chances: np.ndarray,
    counts: np.ndarray,
    shard: int,
    shards: int,
) -> list[tuple]:
    """Return the hitting probability of each (source, target) channel pair, sharded by target.

    Each row also holds the target's hitting probability from Start, the target's conversion
    probability, and the conversion probability from Start.
    """
    solver = _create_solver(origins, targets, chances, counts=counts)
    indices = np.arange(len(solver.states))
    conversion_probs = solver.collected(solver.step_back(0 * indices, (1, 0))).tolist()
    channels = [(state, i) for i, state in enumerate(solver.states) if state != START]
    rows = []
    for target, target_idx in channels[shard::shards]:
        expected_visits = solver.collected((indices == target_idx).astype(float))
        hitting_probs = (expected_visits / expected_visits[target_idx]).tolist()
        target_stats = (
            hitting_probs[solver.start],
            conversion_probs[target_idx],
            conversion_probs[solver.start],
        )
        rows += [
            (source, target, hitting_probs[i], *target_stats)
            for source, i in channels
            if i != target_idx
        ]
    return rows


def horizon(
    origins: np.ndarray, targets: np.ndarray, chances: np.ndarray, last_step: int
) -> list[tuple]:
    """Return the converted, lost and unabsorbed probabilities for each state and step count."""
    chain = _AbsorbingChain(origins, targets, chances)
    converted = lost = np.zeros(len(chain.states))
    unabsorbed = np.ones(len(chain.states))
    rows = []
    for steps in range(1, last_step + 1):
        converted = chain.step_back(converted, (1, 0))
        lost = chain.step_back(lost, (0, 1))
        unabsorbed = chain.step_back(unabsorbed, (0, 0))
        outcome_probs = np.column_stack([converted, lost, unabsorbed]).tolist()
        rows += [
            (state, steps, *probs) for state, probs in zip(chain.states, outcome_probs)
        ]
    return rows
