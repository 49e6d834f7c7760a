"""Brute-force reference implementations of the models in pure Python."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

ABSORBING_STATES = ("Conversion", "Null")


class Touch(NamedTuple):
    uid: str | None
    time: object
    interaction: str | None
    channel: str | None
    conversion: int | None
    campaign_id: str | None


class Journey(NamedTuple):
    uid: str | None
    touches: list[Touch]

    @property
    def converts(self) -> bool:
        return [t.conversion for t in self.touches if t.conversion is not None][
            -1:
        ] == [1]

    @property
    def channels(self) -> list[str]:
        return [t.channel for t in self.touches if t.channel is not None]

    @property
    def seen(self) -> set[str]:
        return {
            t.channel
            for t in self.touches
            if t.channel is not None and t.conversion == 0
        }

    @property
    def end(self) -> str:
        return "Conversion" if self.converts else "Null"

    @property
    def states(self) -> list[str]:
        return [
            "Start",
            *(state.strip() for state in ">".join(self.channels).split(">")),
            self.end,
        ]

    @property
    def campaign_states(self) -> list:
        campaigns = [
            (t.campaign_id,) for t in self.touches if t.campaign_id is not None
        ]
        return ["Start", *campaigns, self.end]


def journeys(rows: Iterable[tuple]) -> list[Journey]:
    def sort_key(t: Touch) -> list:
        return [
            (v is not None, v) for v in (t.time, t.conversion, t.channel, t.campaign_id)
        ]

    touches_by_user = defaultdict(list)
    for row in sorted((Touch(*row) for row in rows), key=sort_key):
        touches_by_user[row.uid].append(row)
    return [Journey(*entry) for entry in touches_by_user.items()]


def count_transitions(paths: Iterable[list]) -> Counter:
    return Counter(transition for path in paths for transition in pairwise(path))


def solve(transitions: Counter, removed_states=()) -> dict:
    """Solve one linear system for each state's conversion probability and expected step count."""
    states = list(
        dict.fromkeys(
            source for source, _ in transitions if source not in ABSORBING_STATES
        )
    )
    state_index = {state: i for i, state in enumerate(states)}
    coefficients = [[0] * len(states) for _ in states]
    rewards = [[0, 0] for _ in states]
    for (source, target), count in transitions.items():
        if source in ABSORBING_STATES:
            continue
        row = state_index[source]
        coefficients[row][row] += count
        if source not in removed_states:
            rewards[row][0] += count * (target == "Conversion")
            rewards[row][1] += count
            if target not in ABSORBING_STATES:
                coefficients[row][state_index[target]] -= count
    return dict(zip(states, np.linalg.solve(coefficients, rewards).tolist()))


def compute_removal_effect(transitions: Counter, removed_states) -> float:
    return (
        1
        - solve(transitions, removed_states)["Start"][0]
        / solve(transitions)["Start"][0]
    )


def get_removable_states(transitions: Counter) -> list:
    return sorted({source for source, _ in transitions} - {"Start", *ABSORBING_STATES})


def with_shares(effects: dict) -> list[tuple]:
    return [
        (name, value, value / sum(effects.values())) for name, value in effects.items()
    ]


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.0001
) -> np.ndarray:
    """Return L2-regularized logistic regression weights. The first feature is the intercept."""
    ridge = (
        2 * l2_penalty * len(features) * np.diag([0] + [1] * (features.shape[1] - 1))
    )
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge @ weights
        )
    return weights
