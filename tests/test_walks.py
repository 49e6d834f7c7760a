"""Tests that compare both Markov chain solvers with a brute-force linear solve per scenario."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from pathcredit.operators import (
    absorbing,
    campaign_chain,
    chain,
    higher_order,
    large_chain,
)
from pathcredit.operators.chain import (
    CHAIN_EDGES_SETTING,
    MAX_CHAIN_EDGES,
    transition_counts,
)
from pathcredit.operators.tally import tally
from pathcredit.operators.walks import MAX_DENSE_STATES
from pathcredit.plans import walks
from tests import brute_force as slow
from tests.made_up import EDGE_CASE_TOUCHES, SEVEN_USERS
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    make_journey_touches,
)

TRANSITION_COUNTS_SCHEMA = (
    "start_state string, end_state string, total_transitions bigint"
)
JOURNEYS = slow.journeys(EDGE_CASE_TOUCHES)
TRANSITION_COUNTS = slow.count_transitions(journey.states for journey in JOURNEYS)
CAMPAIGN_TRANSITION_COUNTS = slow.count_transitions(
    journey.campaign_states for journey in JOURNEYS
)

parametrize_solvers = pytest.mark.parametrize(
    "dense_states", [MAX_DENSE_STATES, 0], ids=["in one task", "distributed"]
)


@pytest.fixture(params=["inverse", "sparse in shards", "joins"])
def max_edges(request, monkeypatch):
    """Select each removal-effect strategy: matrix inverse, sharded sparse solve and joins."""
    if request.param == "sparse in shards":
        monkeypatch.setattr("pathcredit.operators.walks.MAX_DENSE_STATES", 0)
        monkeypatch.setattr(absorbing, "SOLVED_EDGES_PER_TASK", 500)
    return 0 if request.param == "joins" else MAX_CHAIN_EDGES


def make_transition_counts_df(spark, transitions: Counter):
    return make_df(
        spark,
        [(*edge, count) for edge, count in transitions.items()],
        TRANSITION_COUNTS_SCHEMA,
    )


def assert_within_bound(effects_df, exact_effects: dict):
    """Assert that estimates are 0-4% above the exact effects and shares are normalized to 1."""
    rows = collect_tuples(effects_df)
    assert sorted(campaign for campaign, _, _ in rows) == sorted(exact_effects)
    total = sum(estimate for _, estimate, _ in rows)
    for campaign, estimate, share in rows:
        assert (
            exact_effects[campaign] - 1e-9
            <= estimate
            <= 1.04 * exact_effects[campaign] + 1e-9
        )
        assert share == pytest.approx(estimate / total)


def compute_exact_removal_effects(transitions: Counter) -> dict:
    return {
        state[1:]: slow.compute_removal_effect(transitions, [state])
        for state in slow.get_removable_states(transitions)
    }


def test_worked_example(spark):
    counts_df = transition_counts(tally(make_df(spark, SEVEN_USERS)))
    probabilities_df = absorbing.exact_attribution(counts_df).select(
        "channel", "probability_without"
    )
    assert_same_rows(probabilities_df, [("A", 4 / 21), ("B", 23 / 112), ("C", 2 / 7)])


@parametrize_solvers
def test_absorption_probabilities(spark, dense_states):
    transitions = TRANSITION_COUNTS + slow.count_transitions(
        [["Start", "Mail", "dead", "end", "dead", "Null"]]
    )
    result = collect_tuples(
        absorbing.absorption_probabilities(
            make_transition_counts_df(spark, transitions), dense_states
        )
    )
    assert_same_rows(
        result, [(state, *values) for state, values in slow.solve(transitions).items()]
    )
    assert [
        probability for state, probability, _ in result if state in ("dead", "end")
    ] == [0, 0]


def test_exact_attribution(spark, max_edges):
    result_df = absorbing.exact_attribution(
        make_transition_counts_df(spark, TRANSITION_COUNTS), max_edges=max_edges
    )
    effects = {
        channel: slow.compute_removal_effect(TRANSITION_COUNTS, [channel])
        for channel in slow.get_removable_states(TRANSITION_COUNTS)
    }
    assert_same_rows(result_df.drop("probability_without"), slow.with_shares(effects))


@pytest.mark.parametrize("max_edges", ["inverse", "sparse in shards"], indirect=True)
def test_pair_removal_effects(spark, odd_dir, monkeypatch, max_edges):
    monkeypatch.setattr(absorbing, "PAIRS_PER_TASK", 30)
    single_effects = {
        channel: slow.compute_removal_effect(TRANSITION_COUNTS, [channel])
        for channel in slow.get_removable_states(TRANSITION_COUNTS)
    }
    pair_effects = {
        pair: slow.compute_removal_effect(TRANSITION_COUNTS, pair)
        for pair in combinations(single_effects, 2)
    }
    expected = [
        (a, b, effect, single_effects[a] + single_effects[b] - effect)
        for (a, b), effect in pair_effects.items()
    ]
    assert_same_rows(walks.pair_removal_effects(spark, odd_dir), expected)


def test_distributed_conversion_horizon_matches_dense_solver(spark, short_legs):
    counts_df = make_transition_counts_df(spark, TRANSITION_COUNTS)
    distributed_df = absorbing.conversion_horizon(counts_df, 3, dense_states=0)
    assert_same_rows(distributed_df, absorbing.conversion_horizon(counts_df, 3))


def test_second_order_attribution(spark, odd_dir, short_legs):
    def to_second_order_states(states):
        state_aliases = {("Start", "Start"): "Start"}
        pairs = pairwise(["Start", *states])
        return [
            (
                pair[1]
                if pair[1] in slow.ABSORBING_STATES
                else state_aliases.get(pair, pair)
            )
            for pair in pairs
        ]

    transitions = slow.count_transitions(
        to_second_order_states(journey.states) for journey in JOURNEYS
    )
    pair_states = {
        start_state for start_state, _ in transitions if isinstance(start_state, tuple)
    }
    effects = {
        channel: slow.compute_removal_effect(
            transitions, {pair for pair in pair_states if pair[1] == channel}
        )
        for channel in slow.get_removable_states(TRANSITION_COUNTS)
    }
    result_df = walks.second_order_markov_attribution(spark, odd_dir)
    assert_same_rows(result_df, slow.with_shares(effects))


def test_second_order_attribution_distinguishes_paths_by_previous_channel(
    spark, max_edges
):
    rows = make_journey_touches("a", "AC", converts=True) + make_journey_touches(
        "b", "BC"
    )
    result_df = higher_order.second_order_attribution(make_df(spark, rows), max_edges)
    assert_same_rows(result_df, [("A", 1, 0.5), ("B", 0, 0), ("C", 1, 0.5)])


def test_campaign_names_do_not_collide_with_reserved_states(spark, odd_dir, short_legs):
    values = slow.solve(CAMPAIGN_TRANSITION_COUNTS)
    campaigns = slow.get_removable_states(CAMPAIGN_TRANSITION_COUNTS)
    expected = [(*campaign, *values[campaign]) for campaign in campaigns]
    assert_same_rows(walks.campaign_chain_values(spark, odd_dir), expected)
    effects = {
        campaign[0]: slow.compute_removal_effect(CAMPAIGN_TRANSITION_COUNTS, [campaign])
        for campaign in campaigns
    }
    assert_within_bound(walks.campaign_removal_effects(spark, odd_dir), effects)


def test_removal_effects_when_chain_exceeds_broadcast_limit(
    spark, short_legs, monkeypatch
):
    monkeypatch.setattr(large_chain, "MAX_BROADCAST_ROWS", 0)
    paths = [
        ["Start", "#hub", f"#{n}", "#hub", f"#{n % 2}", slow.ABSORBING_STATES[n % 2]]
        for n in range(8)
    ]
    transitions = slow.count_transitions(paths)
    result_df = campaign_chain.campaign_removal_effects(
        make_transition_counts_df(spark, transitions)
    )
    assert_within_bound(result_df, compute_exact_removal_effects(transitions))


def test_solves_dense_chain_with_millions_of_edges(spark):
    # Each ordered pair of campaigns has one transition. From any campaign, a quarter of the
    # transitions go to Conversion and a quarter go to Null.
    num_campaigns = 2100
    campaign_edges_df = spark.range(
        num_campaigns * num_campaigns, numPartitions=8
    ).selectExpr(
        f"concat('#', id div {num_campaigns}) AS start_state",
        f"concat('#', id % {num_campaigns}) AS end_state",
        "1L AS total_transitions",
    )
    boundary_edges_df = spark.range(num_campaigns).selectExpr(
        f"stack(3, 'Start', concat('#', id), {num_campaigns}L, concat('#', id), 'Conversion', {num_campaigns // 2}L,"
        f" concat('#', id), 'Null', {num_campaigns // 2}L)"
    )
    counts_df = campaign_edges_df.union(boundary_edges_df)
    campaigns = list(map(str, range(num_campaigns)))
    assert_same_rows(
        campaign_chain.campaign_absorption_probabilities(counts_df),
        [(c, 0.5, 2) for c in campaigns],
    )
    effects_df = campaign_chain.campaign_removal_effects(counts_df)
    assert_within_bound(effects_df, dict.fromkeys(campaigns, 2 / (num_campaigns + 1)))


def test_solver_falls_back_to_joins_above_edge_limit(spark):
    session = spark.newSession()
    session.conf.set(CHAIN_EDGES_SETTING, "2")
    transitions = slow.count_transitions(
        [["Start", "A", "B", "A", "Conversion"], ["Start", "B", "Null"]]
    )
    result_df = absorbing.absorption_probabilities(
        make_transition_counts_df(session, transitions)
    )
    assert_same_rows(
        result_df,
        [(state, *values) for state, values in slow.solve(transitions).items()],
    )


@pytest.mark.parametrize("by", [(), ["segment"]])
def test_pack_chains_keeps_all_edges_or_raises_above_limit(spark, by):
    session = spark.newSession()
    session.conf.set(CHAIN_EDGES_SETTING, "3")

    def collect_packed_end_states(num_edges):
        columns = "'Start' AS start_state", "string(id) AS end_state", "1 AS segment"
        matrix_df = session.range(num_edges).selectExpr(
            *columns, f"1 / {num_edges} AS transition_probability"
        )
        return collect_tuples(
            chain.pack_chains(matrix_df, by).select("edges.end_state")
        )

    assert collect_packed_end_states(3) == [(["2", "1", "0"],)]
    for num_edges in (4, 1000):
        with pytest.raises(Exception, match="more than 3 edges"):
            collect_packed_end_states(num_edges)


def test_large_chain_effects_stay_within_bound_with_hub_and_bot_traffic(
    spark, short_legs
):
    rng = random.Random(5)
    campaigns = [f"#{i}" for i in range(60)] + ["#hub"] * 30
    paths = [
        [
            "Start",
            *rng.choices(campaigns, k=rng.randint(1, 5)),
            rng.choice(slow.ABSORBING_STATES),
        ]
        for _ in range(600)
    ]
    bot_path = ["Start", *["#ping", "#pong"] * 50_000, "#hub", "Conversion"]
    transitions = slow.count_transitions([*paths, bot_path])
    result_df = campaign_chain.campaign_removal_effects(
        make_transition_counts_df(spark, transitions)
    )
    assert_within_bound(result_df, compute_exact_removal_effects(transitions))


def test_effects_are_null_without_conversions(spark):
    counts_df = make_transition_counts_df(
        spark, slow.count_transitions([["Start", "#a", "#b", "Null"]])
    )
    assert_same_rows(
        campaign_chain.campaign_removal_effects(counts_df),
        [("a", None, None), ("b", None, None)],
    )
    assert collect_tuples(absorbing.pair_removal_effects(counts_df)) == [
        ("#a", "#b", None, None)
    ]


def test_shares_are_null_without_conversions(spark, max_edges):
    counts_df = make_transition_counts_df(
        spark, slow.count_transitions([["Start", "A", "B", "Null"]])
    )
    result_df = absorbing.exact_attribution(counts_df, max_edges=max_edges)
    assert_same_rows(result_df, [("A", 0, None, None), ("B", 0, None, None)])


@pytest.mark.parametrize("max_edges", ["inverse", "sparse in shards"], indirect=True)
def test_removal_effects_are_exact_with_long_cyclic_bot_journey(spark, max_edges):
    transitions = TRANSITION_COUNTS + slow.count_transitions(
        [["Start", *["ping", "pong"] * 50_000, "Mail", "Conversion"]]
    )
    result_df = absorbing.exact_attribution(
        make_transition_counts_df(spark, transitions), max_edges=max_edges
    )
    effects = {
        channel: slow.compute_removal_effect(transitions, [channel])
        for channel in slow.get_removable_states(transitions)
    }
    assert_same_rows(result_df.drop("probability_without"), slow.with_shares(effects))


@pytest.mark.parametrize(
    "job",
    [
        walks.absorption_probabilities,
        walks.exact_markov_attribution,
        walks.pair_removal_effects,
        walks.second_order_markov_attribution,
        walks.campaign_chain_values,
        walks.campaign_removal_effects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
