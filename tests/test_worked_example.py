"""Tests against hand-calculated results for a small set of journeys."""

import pytest

from pathcredit import schemas
from pathcredit.functions.shares import round_ratio
from pathcredit.functions.states import register_sql_functions
from pathcredit.operators import attribution, chain, journeys, removal, spend
from pathcredit.operators.tally import tally
from tests.made_up import SEVEN_USERS
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    touch,
    collect_tuples,
    make_journey_touches,
)


def build_transition_matrix(spark, rows):
    return chain.transition_matrix(chain.transition_counts(tally(make_df(spark, rows))))


def test_journeys_order_touches_by_time_conversion_flag_and_channel(spark):
    rows = [
        *[touch("tie", 1, "A", 1), touch("tie", 1, "B")],
        *[touch("gap", 3, "B"), touch("gap", 2, None), touch("gap", None, "A")],
        *[touch("blank flag", 1, "A", 1), touch("blank flag", 2, "B", None)],
        *[touch("later ad", 1, "A", 1), touch("later ad", 2, "B")],
        touch(None, 1, None, 2),
    ]
    assert_same_rows(
        journeys.user_journeys(make_df(spark, rows)),
        [
            ("tie", "Start > B > A > Conversion", "B", "A", 1, [1, 1]),
            ("gap", "Start > A > B > Null", "A", "B", 0, [1, 2, 3]),
            ("blank flag", "Start > A > B > Conversion", "A", "B", 1, [1, 2]),
            ("later ad", "Start > A > B > Null", "A", "B", 0, [1, 2]),
            (None, "Start >  > Null", None, None, 2, [1]),
        ],
    )


def test_cycles_are_broken_in_descending_state_name_order(spark):
    assert_same_rows(
        removal.conversion_probability(build_transition_matrix(spark, SEVEN_USERS)),
        [(None, 9 / 28), ("A", 4 / 21), ("B", 5 / 28), ("C", 1 / 5)],
    )


def test_removal_effects_are_unchanged_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(removal, "EDGE_VISITS_PER_TASK", 10)
    effects_df = removal.removal_effects(build_transition_matrix(spark, SEVEN_USERS))
    assert_same_rows(effects_df, [("A", 0.41), ("B", 0.44), ("C", 0.38)])


def test_removal_effect_can_be_negative(spark):
    rows = (
        make_journey_touches("a", "ZBA")
        + make_journey_touches("b", "AB", converts=True)
        + make_journey_touches("c", "AB", converts=True)
    )
    assert (
        dict(
            collect_tuples(
                removal.removal_effects(build_transition_matrix(spark, rows))
            )
        )["Z"]
        == -0.33
    )


def test_solves_path_longer_than_recursion_limit(spark):
    rows = make_journey_touches("a", [f"step {i}" for i in range(1200)], converts=True)
    effects_df = removal.removal_effects(build_transition_matrix(spark, rows))
    assert [effect for _, effect in collect_tuples(effects_df)] == [1.0] * 1200


def test_markov_shares_are_null_without_conversions(spark):
    credit_df = attribution.credit(
        tally(make_df(spark, make_journey_touches("a", "AB")))
    )
    assert_same_rows(
        credit_df, [("markov_chain", channel, None, None) for channel in "AB"]
    )


def test_attribution_cpa_and_spend_optimization_end_to_end(spark):
    budget_rows = [("c", 10_000.0, {"A": 0.5, "B": 0.25, "C": 0.25}, at(0))]
    spend_df = spend.spend_by_channel(
        make_df(spark, budget_rows, schemas.AD_SPEND_SCHEMA)
    )
    credit_df = attribution.credit(tally(make_df(spark, SEVEN_USERS)))
    assert_same_rows(
        credit_df,
        [
            *[("first_touch", "A", 0.67, 2), ("first_touch", "B", 0.33, 1)],
            *[("last_touch", channel, 0.33, 1) for channel in "ABC"],
            *[
                ("markov_chain", channel, share, 1)
                for channel, share in zip("ABC", (0.33, 0.36, 0.31))
            ],
        ],
    )
    cpa_df = spend.cost_per_acquisition(spend_df, credit_df).where(
        "attribution_model = 'first_touch'"
    )
    assert_same_rows(
        cpa_df.select("channel", "cpa_in_dollars"), [("A", 2500), ("B", 2500)]
    )
    proposed_spend_df = spend.optimize_spend(spend_df, credit_df)
    assert_same_rows(
        proposed_spend_df.select("channel", "roas", "proposed_dollar_spend"),
        [("A", 0.66, 3300), ("B", 1.44, 3600), ("C", 1.24, 3100)],
    )


def test_attribution_shares_round_half_up(spark):
    rows = [touch(f"u{i}", 0, "AB"[i > 0], 1) for i in range(8)]
    journey_ends_df = journeys.journey_ends(make_df(spark, rows))
    shares_df = attribution.heuristic_attribution(
        journey_ends_df, models=["last_touch"]
    )
    assert_same_rows(shares_df, [("last_touch", "A", 0.13), ("last_touch", "B", 0.88)])


def test_round_ratio_tolerates_floating_point_error_at_midpoint(spark):
    ratios_df = make_df(
        spark, [(0.125 - 1e-12,), (-0.125 + 1e-12,), (0.125 - 1e-8,)], "ratio double"
    )
    assert collect_tuples(ratios_df.select(round_ratio("ratio"))) == [
        (0.13,),
        (-0.13,),
        (0.12,),
    ]


def test_rejects_chain_whose_probabilities_do_not_sum_to_one(spark):
    invalid_matrix_df = build_transition_matrix(spark, SEVEN_USERS).where(
        "end_state != 'Null'"
    )
    with pytest.raises(Exception, match="transition probabilities of . sum to"):
        removal.markov_attribution(invalid_matrix_df).collect()


def test_rejects_oversized_chain_before_collecting_edges(spark, monkeypatch):
    monkeypatch.setattr(chain, "MAX_CHAIN_EDGES", 12)
    with pytest.raises(Exception, match="more than 12 edges"):
        removal.removal_effects(build_transition_matrix(spark, SEVEN_USERS)).collect()


def test_transition_array_sql_function_lists_path_transitions(spark):
    register_sql_functions(spark)
    transitions = spark.sql(
        "SELECT transition_array('Start > A\xa0>B > Null')"
    ).first()[0]
    assert transitions == ["Start > A", "A > B", "B > Null"]
