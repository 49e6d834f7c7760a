"""Tests for invariants that must hold for any touch log."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pathcredit.operators import absorbing, chain, journeys, removal
from pathcredit.operators.tally import sum_counts, tally, compute_count_delta
from pathcredit.plans import attribution, ingest, markov
from tests import brute_force as slow
from tests.made_up import EDGE_CASE_CHANNELS, EDGE_CASE_TOUCHES
from tests.support import assert_same_rows, make_df, touch, collect_tuples

fast_settings = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def touch_log_strategy(channels: list) -> st.SearchStrategy:
    row = st.builds(
        touch,
        st.sampled_from([None, *"abcdef"]),
        st.none() | st.integers(0, 5),
        st.sampled_from(channels),
        st.sampled_from([1, 0, None, 2]),
        st.sampled_from("xyz"),
    )
    return st.lists(row, min_size=40, max_size=80)


@fast_settings
@given(touch_log_strategy(EDGE_CASE_CHANNELS), st.integers(0, 40))
def test_incremental_counts_match_full_recompute(spark, rows, split_index):
    existing = make_df(spark, rows[:split_index])
    batch = make_df(spark, rows[split_index:])
    updated = sum_counts(
        tally(existing).unionByName(compute_count_delta(existing, batch))
    )
    assert_same_rows(updated, tally(make_df(spark, rows[::-1])))


@fast_settings
@given(touch_log_strategy([*"ABCD", None]))
def test_acyclic_conversion_probability_never_exceeds_observed_rate(spark, rows):
    by = ["campaign_id"]
    matrix = chain.transition_matrix(
        chain.transition_counts(tally(make_df(spark, rows), by), by), by
    )
    for campaign, _, probability in collect_tuples(
        removal.conversion_probability(matrix, by)
    ):
        observed = slow.journeys(row for row in rows if row[-1] == campaign)
        assert (
            probability
            <= sum(journey.converts for journey in observed) / len(observed) + 1e-12
        )


@fast_settings
@given(touch_log_strategy([*"ABCD"]))
def test_absorbing_chain_matches_observed_rate_and_path_length(spark, rows):
    counts = chain.transition_counts(tally(make_df(spark, rows)))
    start = absorbing.absorption_probabilities(counts).where("state = 'Start'").first()
    outcomes = [journey.converts for journey in slow.journeys(rows)]
    assert start.conversion_probability == pytest.approx(sum(outcomes) / len(outcomes))
    assert start.expected_steps == pytest.approx(len(rows) / len(outcomes) + 1)


def test_journey_parts_reconstruct_full_journey(spark, short_legs):
    touches = make_df(spark, EDGE_CASE_TOUCHES)
    parts = defaultdict(list)
    for part in journeys.build_journey_parts(touches, 3).orderBy("part_no").collect():
        parts[part.uid].append(part)
        assert part.part_no == len(parts[part.uid]) and len(part.visiting_order) <= 3
    for journey in journeys.user_journeys(touches).collect():
        user_parts = parts[journey.uid]
        route = " > ".join(part.route for part in user_parts if part.route is not None)
        assert journey.path.rpartition(" > ")[0] == f"Start > {route}"
        assert journey.visiting_order == [
            rank for p in user_parts for rank in p.visiting_order
        ]


def test_union_of_accepted_and_quarantined_touches_equals_input(
    spark, warehouse, odd_dir
):
    quarantined = ingest.touch_quarantine(spark, odd_dir, warehouse).drop("faults")
    assert_same_rows(
        quarantined.union(spark.table("accepted_touches")), EDGE_CASE_TOUCHES
    )


def test_markov_attribution_merge_is_idempotent(spark, warehouse, odd_dir):
    heuristic = collect_tuples(
        attribution.heuristic_attribution(spark, odd_dir, warehouse)
    )
    for _ in range(2):
        merged = attribution.markov_attribution_merge(spark, odd_dir, warehouse)
        assert_same_rows(
            merged,
            heuristic + collect_tuples(spark.table("markov_chain_attribution_update")),
        )


def test_published_transitions_sum_to_transition_matrix(spark, odd_dir):
    markov.state_transitions(spark, odd_dir)
    markov.transition_matrix(spark, odd_dir)
    counts_sql = (
        "SELECT transition, sum(cnt) FROM markov_state_transitions GROUP BY transition"
    )
    matrix_sql = "SELECT start_state || ' > ' || end_state, total_transitions FROM transition_matrix"
    assert_same_rows(spark.sql(counts_sql), spark.sql(matrix_sql))
