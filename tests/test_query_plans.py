"""Check the physical plan properties that jobs rely on to scale."""

import re

import pytest

from pathcredit.operators import journeys, reports, weighted
from pathcredit.operators.days import filter_to_batch_days
from pathcredit.operators.skew import HEAVY_ROWS_SETTING, split_heavy_keys
from pathcredit.operators.tally import state_transitions, tally
from pathcredit.sources.datasets import read_touches
from tests.made_up import EDGE_CASE_TOUCHES
from tests.support import assert_same_rows, make_df, count_rows_read, touch


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(operator) -> str:
        operator(read_touches(spark, small_dir)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "operator", [journeys.touch_order, journeys.user_journeys, state_transitions, tally]
)
def test_plan_has_one_scan_one_uid_shuffle_and_no_python_udfs(plan_of, operator):
    plan = plan_of(operator)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(uid") == 1
    assert "Python" not in plan
    assert not re.search(r"\b(interaction|campaign_id)#", plan)


@pytest.mark.parametrize(
    "operator",
    [
        journeys.journey_ends,
        reports.channel_assists,
        reports.cohort_conversion_lag,
        weighted.linear_attribution,
        weighted.position_based_attribution,
        weighted.time_decay_attribution,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(plan_of, operator):
    pre_shuffle_plan = plan_of(operator).rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan
    assert "collect_list" not in pre_shuffle_plan


@pytest.mark.parametrize("operator", [journeys.journey_ends, journeys.journey_outcomes])
def test_journey_endpoints_are_computed_without_sorting(plan_of, operator):
    plan = plan_of(operator)
    assert "Sort" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "last_hour", [0, 60_000_000], ids=["codes", "too long for codes"]
)
def test_hash_aggregated_endpoints_break_ties_like_sorted_journeys(spark, last_hour):
    boundary_rows = [
        touch("flags", last_hour, "A", flag) for flag in (-(2**31), 2**31 - 1)
    ]
    touches = make_df(spark, [*EDGE_CASE_TOUCHES, *boundary_rows])
    ordered = journeys.user_journeys(touches)
    converted_expr = "int(conversion <=> 1)"
    expected = ordered.selectExpr(
        "uid", "first_interaction", "last_interaction", converted_expr
    )
    assert_same_rows(journeys.journey_ends(touches), expected)
    assert_same_rows(
        journeys.journey_outcomes(touches), ordered.select("uid", "conversion")
    )


def test_skew_handling_pushes_down_filter_and_limits_scans(
    spark, medium_dir, plan_of, short_legs
):
    spark.conf.set(HEAVY_ROWS_SETTING, "250")
    heavy_plan = plan_of(lambda touches: split_heavy_keys(touches, ["uid"]).heavy)
    assert re.search(r"PushedFilters: \[[^]]*\(uid,", heavy_plan)
    spark.conf.set(HEAVY_ROWS_SETTING, "1000")
    touches = read_touches(spark, medium_dir)
    # One scan each for the sample, regular users, heavy users' segment bounds and their segments.
    assert (
        count_rows_read(spark, lambda: tally(touches).collect()) < 4.5 * touches.count()
    )


def test_filters_are_pushed_down_to_file_scan(plan_of):
    assert "EqualTo(conversion,1)" in plan_of(reports.conversions_by_date)
    plan = plan_of(
        lambda touches: filter_to_batch_days(touches, touches.dropna().limit(1))
    )
    assert "PushedFilters: [Or(IsNull(time),And(GreaterThanOrEqual(time" in plan


def test_heavy_user_segments_are_ranked_without_sort_aggregate(
    spark, short_legs, capsys
):
    hours = [None] * 12 + [1] * 7 + list(range(2, 13))
    ranked = journeys.touch_order(
        make_df(spark, [touch("robot", hour, "A") for hour in hours])
    )
    ranked.explain()
    plan = capsys.readouterr().out
    assert "_leg" in plan and "SortAggregate" not in plan
    assert_same_rows(
        ranked.select("visit_order"), [((hour or 0) + 1,) for hour in hours]
    )
