"""Test that sketch and bootstrap estimates stay within their stated error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from pathcredit.operators.bootstrap import confidence_intervals
from pathcredit.plans import estimates
from pathcredit.sources.datasets import read_touches
from tests import brute_force as slow
from tests.made_up import EDGE_CASE_TOUCHES
from tests.support import (
    assert_same_rows,
    make_df,
    collect_tuples,
    make_journey_touches,
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def log(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, [
        slow.Touch(*row) for row in collect_tuples(read_touches(spark, data_dir))
    ]


def assert_reach(result, groups: dict) -> None:
    actual = {
        tuple(key): (touches, users) for *key, touches, users in collect_tuples(result)
    }
    assert actual.keys() == groups.keys()
    for key, uids in groups.items():
        assert actual[key] == (
            len(uids),
            pytest.approx(len(set(uids) - {None}), rel=0.03),
        )


def test_channel_reach(spark, log):
    data_dir, touches = log
    groups = defaultdict(list)
    for t in touches:
        week = t.time and t.time.date() - timedelta(days=t.time.weekday())
        groups["channel_week", t.channel, week].append(t.uid)
        groups["channel", t.channel, None].append(t.uid)
        groups["total", None, None].append(t.uid)
    assert_reach(estimates.channel_reach_estimate(spark, data_dir), groups)


def test_rolling_campaign_reach(spark, log):
    data_dir, touches = log
    daily_uids = defaultdict(list)
    for t in touches:
        if t.campaign_id is not None and t.time is not None:
            daily_uids[t.campaign_id, t.time.date()].append(t.uid)
    windows = {
        (campaign, day): [
            uid
            for lag in range(7)
            for uid in daily_uids.get((campaign, day - timedelta(lag)), [])
        ]
        for campaign, day in daily_uids
    }
    assert_reach(estimates.rolling_campaign_reach(spark, data_dir), windows)


def test_time_to_conversion_quantiles(spark, log):
    data_dir, touches = log
    durations = defaultdict(list)
    for journey in slow.journeys(touches):
        timestamped = [t for t in journey.touches if t.time is not None]
        conversion_times = [t.time for t in timestamped if t.conversion == 1]
        if journey.converts and conversion_times:
            first_channel = next(iter(journey.channels), None)
            durations[first_channel].append(
                (conversion_times[-1] - timestamped[0].time).total_seconds()
            )
    rows = collect_tuples(estimates.time_to_conversion_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for channel, count, *quantiles in rows:
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                i
                for i, duration in enumerate(sorted(durations[channel]), 1)
                if duration == value
            ]
            assert any(abs(rank - level * count) <= 1 for rank in ranks)


def compute_expected_shares(journeys: list) -> dict:
    converting_paths = [
        journey.channels or [None] for journey in journeys if journey.converts
    ]
    shares = Counter()
    for channels in converting_paths:
        shares["first_touch", channels[0]] += 1 / len(converting_paths)
        shares["last_touch", channels[-1]] += 1 / len(converting_paths)
    transitions = slow.count_transitions(journey.states for journey in journeys)
    effects = {
        channel: slow.compute_removal_effect(transitions, [channel])
        for channel in slow.get_removable_states(transitions)
    }
    return {
        **shares,
        **{("markov_exact", name): s for name, _, s in slow.with_shares(effects)},
    }


def test_intervals_match_journey_level_bootstrap(spark, odd_dir):
    journeys = slow.journeys(EDGE_CASE_TOUCHES)
    rng = random.Random(1)
    replicates = [
        compute_expected_shares(rng.choices(journeys, k=len(journeys)))
        for _ in range(600)
    ]
    rows = collect_tuples(estimates.attribution_confidence_intervals(spark, odd_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*k, v) for k, v in compute_expected_shares(journeys).items()],
    )
    for model, channel, _, lower, upper in rows:
        sampled_shares = [
            replicate.get((model, channel), 0) for replicate in replicates
        ]
        lower_min, lower_max, upper_min, upper_max = np.quantile(
            sampled_shares, [0.001, 0.1, 0.9, 0.999]
        )
        assert lower_min - 0.001 <= lower <= lower_max + 0.001
        assert upper_min - 0.001 <= upper <= upper_max + 0.001
    assert_same_rows(
        confidence_intervals(make_df(spark, EDGE_CASE_TOUCHES[::-1])), rows
    )


def test_intervals_match_binomial_width_with_many_journeys_per_bucket(spark):
    touches = spark.range(100_000).selectExpr(
        "string(id) AS uid",
        "timestamp_seconds(0) AS time",
        "IF(id % 5 = 0, 'A', 'B') AS channel",
        "1 AS conversion",
    )
    for _, channel, share, lower, upper in collect_tuples(
        confidence_intervals(touches)
    ):
        assert lower < share < upper and share == pytest.approx(
            {"A": 0.2, "B": 0.8}[channel]
        )
        assert upper - lower == pytest.approx(
            2 * 1.96 * (0.2 * 0.8 / 100_000) ** 0.5, rel=0.15
        )


def test_single_journey_yields_zero_width_intervals(spark):
    result = confidence_intervals(
        make_df(spark, make_journey_touches("only", "A", converts=True)), resamples=50
    )
    models = ("first_touch", "last_touch", "markov_exact")
    assert_same_rows(result, [(model, "A", 1, 1, 1) for model in models])


def test_estimates_handle_empty_input(spark, empty_dir):
    reach = estimates.channel_reach_estimate(spark, empty_dir)
    assert collect_tuples(reach) == [("total", None, None, 0, 0)]
    assert estimates.rolling_campaign_reach(spark, empty_dir).collect() == []
    assert estimates.time_to_conversion_quantiles(spark, empty_dir).collect() == []
    assert estimates.attribution_confidence_intervals(spark, empty_dir).collect() == []
