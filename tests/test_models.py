"""Validate fitted models against reference solutions, held-out users and simulated ground truth."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcredit.models import clusters, effects, examples, response, survival
from pathcredit.models.regression import MAX_DENSE_FEATURES
from pathcredit.operators.journeys import HELD_OUT
from pathcredit.plans import learning
from pathcredit.sources.datasets import read_touches
from tests import brute_force as slow
from tests.made_up import EDGE_CASE_TOUCHES, SEVEN_USERS
from tests.support import (
    assert_same_rows,
    make_df,
    touch,
    collect_tuples,
    make_journey_touches,
)

parametrize_solvers = pytest.mark.parametrize(
    ("rows", "dense_features"),
    [
        (EDGE_CASE_TOUCHES, MAX_DENSE_FEATURES),
        (SEVEN_USERS + EDGE_CASE_TOUCHES[-3:], 0),
    ],
    ids=["whole Hessian", "Hessian products"],
)


def build_exposure_features(journeys: list) -> tuple[list, np.ndarray, np.ndarray]:
    channels = sorted(set().union(*(journey.seen for journey in journeys)))
    exposures = [journey.seen for journey in journeys]
    features = np.array(
        [[1.0, *(channel in seen for channel in channels)] for seen in exposures]
    )
    return (
        [None, *channels],
        features,
        np.array([journey.converts for journey in journeys], float),
    )


@parametrize_solvers
def test_logistic_channel_effects(spark, rows, dense_features):
    names, features, labels = build_exposure_features(slow.journeys(rows))
    odds = np.exp(slow.fit_logistic(features, labels))
    result = effects.logistic_channel_effects(
        make_df(spark, rows), dense_features=dense_features
    )
    assert_same_rows(
        result, list(zip(names, features.sum(axis=0), odds)), tolerance=1e-8
    )


@pytest.mark.parametrize("converts", [True, False])
def test_single_class_labels_produce_no_odds(spark, converts):
    touches = make_df(
        spark,
        make_journey_touches("a", "AB", converts)
        + make_journey_touches("b", "BC", converts),
    )
    assert effects.logistic_channel_effects(touches).collect() == []
    assert all(
        0 < row.score < 1 for row in effects.conversion_propensity(touches).collect()
    )


@parametrize_solvers
def test_media_mix_regression(spark, rows, dense_features):
    days = defaultdict(Counter)
    for t in map(slow.Touch._make, rows):
        if t.time is not None and t.campaign_id is not None:
            days[t.campaign_id, t.time.date()][t.conversion, t.channel] += 1
    channels = sorted(
        {name for day in days.values() for flag, name in day if flag == 0} - {None}
    )
    features = np.array(
        [[1, *(day[0, name] for name in channels)] for day in days.values()]
    )
    targets = [
        sum(n for (flag, _), n in day.items() if flag == 1) for day in days.values()
    ]
    ridge = 0.01 * len(days) * np.diag([0] + [1] * len(channels))
    weights = np.linalg.solve(features.T @ features + ridge, features.T @ targets)
    expected = zip([None, *channels], [None, *features.sum(axis=0)[1:]], weights)
    result = effects.media_mix_regression(
        make_df(spark, rows), dense_features=dense_features
    )
    assert_same_rows(result, list(expected), tolerance=1e-8)


def test_tree_aggregation_combines_partition_sums(spark, monkeypatch):
    monkeypatch.setattr(examples, "SUMS_FETCHED", 2)
    features = f"array({examples.feature('string(id % 2)', 'id')}) AS features"
    dataset = examples.Examples(spark.range(0, 10, 1, 5).selectExpr(features))
    (sums,) = dataset.total(lambda batch: [batch.column_sums(np.ones(batch.size))])
    assert sums.tolist() == [20, 25]


def test_propensity_outperforms_channel_model_on_held_out_users(spark, medium_dir):
    journeys = slow.journeys(collect_tuples(read_touches(spark, medium_dir)))
    _, features, labels = build_exposure_features(journeys)
    held_out = np.array(
        [(journey.uid or "").endswith(("d", "e", "f")) for journey in journeys]
    )
    weights = slow.fit_logistic(features[~held_out], labels[~held_out])

    def log_loss(scores):
        return -np.log(np.where(labels, scores, 1 - scores))[held_out].mean()

    rows = {
        uid: rest
        for uid, *rest in collect_tuples(
            learning.conversion_propensity(spark, medium_dir)
        )
    }
    converted, held_out_flags, scores = np.array(
        [rows[j.uid] for j in journeys], float
    ).T
    assert (converted == labels).all() and (held_out_flags == held_out).all()
    assert log_loss(scores) < log_loss(1 / (1 + np.exp(-features @ weights)))


def test_held_out_labels_do_not_leak_into_scores(spark):
    touches = make_df(spark, EDGE_CASE_TOUCHES)
    corrupted = touches.withColumn(
        "conversion", F.expr(f"conversion * IF({HELD_OUT}, 2, 1)")
    )
    scores = [
        effects.conversion_propensity(df).drop("converted")
        for df in (touches, corrupted)
    ]
    assert_same_rows(*scores)


def assert_good_clusters(result, rows: list[tuple]) -> None:
    journeys = [journey for journey in slow.journeys(rows) if journey.channels]
    names = sorted({channel for journey in journeys for channel in journey.channels})
    counts = np.array(
        [[journey.channels.count(name) for name in names] for journey in journeys]
    )
    mixes = counts / counts.sum(axis=1, keepdims=True)
    assignments = {uid: rest for uid, *rest in collect_tuples(result)}
    assert len(assignments) == len(journeys)
    converted, cluster, distance = map(
        np.array, zip(*(assignments[j.uid] for j in journeys))
    )
    assert converted.tolist() == [journey.converts for journey in journeys]

    def compute_squared_distances(labels):
        centroids = {
            label: mixes[labels == label].mean(axis=0) for label in set(labels)
        }
        sq_dist = ((mixes - [centroids[label] for label in labels]) ** 2).sum(axis=1)
        return sq_dist, np.min(
            [((mixes - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
        )

    assigned_dist, nearest_dist = compute_squared_distances(cluster)
    distinct_mixes = {tuple(mix) for mix in mixes}
    assert distance == pytest.approx(assigned_dist, abs=1e-12)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.99
    assert len(set(cluster)) == min(8, len(distinct_mixes))
    assert len({(*mix, label) for mix, label in zip(mixes, cluster)}) == len(
        distinct_mixes
    )
    dominant = mixes.argmax(axis=1)
    largest = np.argsort(-np.bincount(dominant), kind="stable")[:7]
    baseline_dist, _ = compute_squared_distances(
        np.where(np.isin(dominant, largest), dominant, -1)
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9


def test_clusters_on_sample_data(spark, small_dir):
    rows = collect_tuples(read_touches(spark, small_dir))
    assert_good_clusters(learning.journey_clusters(spark, small_dir), rows)


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_TOUCHES,
        SEVEN_USERS,
        [t for n in range(1, 11) for t in make_journey_touches(f"u{n}", "A" * n + "B")],
    ],
    ids=["odd rows", "fewer mixes than clusters", "one favourite for all"],
)
def test_clusters_on_synthetic_data(spark, rows):
    assert_good_clusters(clusters.journey_clusters(make_df(spark, rows)), rows)


def simulate_hazard_touches(true_params: dict, num_users: int) -> list[tuple]:
    """Simulate touches where each ad may trigger conversions after an exponential delay."""
    rng, rows = np.random.default_rng(11), []
    for user in map(str, range(num_users)):
        events = [rng.exponential(1000)]
        for channel in rng.choice(list(true_params), rng.integers(1, 5)).tolist():
            strength, half_life = true_params[channel]
            day = rng.uniform(0, 40)
            rows.append(touch(user, day * 24, channel))
            events += list(
                day + rng.exponential(half_life / math.log(2), rng.poisson(strength))
            )
        if min(events) < 40:
            rows.append(touch(user, min(events) * 24, None, 1))
    return rows


@pytest.mark.parametrize(
    "dense_features", [MAX_DENSE_FEATURES, 0], ids=["narrow", "wide"]
)
def test_survival_model_recovers_strength_and_half_life(spark, dense_features):
    true_params = {"quick": (0.3, 0.2), "slow": (0.15, 4.0), "useless": (0.0, 1.0)}
    rows = simulate_hazard_touches(true_params, 10_000)
    result = survival.survival_attribution(
        make_df(spark, rows), (0.2, 4.0), dense_features
    )
    fitted = {row.channel: row for row in result.collect()}
    for channel in ("quick", "slow"):
        estimated = (fitted[channel].conversions_per_ad, fitted[channel].half_life_days)
        assert estimated == pytest.approx(true_params[channel], rel=0.15)
    assert fitted["useless"].attribution_percent < 0.02
    total_attributed = sum(row.conversions_attributed for row in fitted.values())
    assert total_attributed == pytest.approx(sum(row[4] for row in rows))


def test_survival_model_attributes_all_first_conversions_in_edge_cases(
    spark, odd_dir, short_legs
):
    events = [t for t in map(slow.Touch._make, EDGE_CASE_TOUCHES) if t.conversion == 1]
    result = learning.survival_attribution(spark, odd_dir).collect()
    converters = {t.uid for t in events if t.time and t.time.timestamp() > 0}
    assert sum(row.conversions_attributed for row in result) == pytest.approx(
        len(converters)
    )
    assert sum(row.attribution_percent for row in result) == pytest.approx(1)
    untimed = {
        row.channel: row.untimed_conversions
        for row in result
        if row.untimed_conversions
    }
    assert untimed == {None: len({t.uid for t in events} - converters)}
    ads = Counter(
        {row.channel: row.ad_touches + row.untimed_ads + row.idle_ads for row in result}
    )
    assert ads == Counter(row[3] for row in EDGE_CASE_TOUCHES if row[4] == 0)


def test_outlier_timestamps_do_not_change_time_at_risk(spark):
    rows = simulate_hazard_touches({"A": (0.3, 1.0)}, 500)
    outliers = [
        touch("0", hours, "A") for hours in (-483_599.99, -100_000, 2000, 500_000)
    ]
    clean, dirty = (
        survival.survival_attribution(make_df(spark, r))
        for r in (rows, rows + outliers)
    )
    assert_same_rows(
        dirty.drop("untimed_ads"), clean.drop("untimed_ads"), tolerance=1e-6
    )
    assert dirty.where("channel = 'A'").first().untimed_ads == len(outliers)


def test_traffic_spike_does_not_exclude_normal_days(spark):
    rows = [touch(f"u{day}", day * 24, "A") for day in range(210)]
    rows += [touch(f"u{day}", day * 24 + 1, None, 1) for day in range(210)]
    rows += [touch(f"burst{n}", 100 * 24, "B") for n in range(300)]
    result = survival.survival_attribution(make_df(spark, rows)).collect()
    assert sum(row.untimed_conversions for row in result) == 0
    assert {row.channel: row.ad_touches for row in result if row.channel} == {
        "A": 210,
        "B": 300,
    }
    assert sum(row.conversions_attributed for row in result) == pytest.approx(210)


@pytest.mark.parametrize(
    ("daily_touches", "length"),
    [
        ({0: 1, 20: 500, 40: 1}, 41),
        ({0: 3, 1: 3, 150: 500, 151: 500, 300: 8}, 301),
        ({-7000: 300, 0: 200, 1: 200}, 2),
        ({0: 1, 50: 1, 100: 1}, 101),
    ],
    ids=["thin ends", "paused campaign", "reset clocks", "sparse log"],
)
def test_observation_window_handles_date_gaps(spark, daily_touches, length):
    rows = [touch("u", day * 24, "A") for day in Counter(daily_touches).elements()]
    start, end = survival.get_observation_window(make_df(spark, rows))
    assert end - start == length


def test_budget_optimizer_recovers_elasticities_and_maximizes_conversions(spark):
    curves = {"A": (2.0, 0.4), "B": (0.3, 0.7)}
    rng = np.random.default_rng(2)
    spend = [
        (f"c{n}", name, round(rng.lognormal(6, 1), 2))
        for n in range(300)
        for name in curves
    ]
    credits = [
        (
            campaign,
            name,
            float(rng.poisson(curves[name][0] * dollars ** curves[name][1])),
        )
        for campaign, name, dollars in spend
    ]
    plan = response.optimize_budgets(
        make_df(
            spark, spend, "campaign_id string, channel string, dollar_spend double"
        ),
        make_df(
            spark,
            credits,
            "campaign_id string, channel string, conversions_attributed double",
        ),
    )
    rows = sorted(plan.collect())
    for a, b in zip(rows[::2], rows[1::2]):
        assert (a.elasticity, b.elasticity) == pytest.approx((0.4, 0.7), abs=0.03)
        budget = a.dollar_spend + b.dollar_spend
        assert a.proposed_dollar_spend + b.proposed_dollar_spend == pytest.approx(
            budget
        )
        spend_a = np.linspace(0, budget, 2001)
        best = max(
            a.expected_conversions * (spend_a / a.dollar_spend) ** a.elasticity
            + b.expected_conversions
            * ((budget - spend_a) / b.dollar_spend) ** b.elasticity
        )
        assert (
            best - 1e-9
            <= a.proposed_conversions + b.proposed_conversions
            <= best * 1.0001
        )


def test_skill_score_is_positive_only_for_diminishing_returns(spark):
    curves = {"bent": (2.0, 0.4), "straight": (0.05, 1.0)}
    rng = np.random.default_rng(3)
    spend = [
        (f"c{n}", name, rng.lognormal(6, 1)) for n in range(200) for name in curves
    ]
    rows = [
        (
            campaign,
            name,
            dollars,
            float(rng.poisson(curves[name][0] * dollars ** curves[name][1])),
        )
        for campaign, name, dollars in spend
    ]
    observations = make_df(
        spark,
        [*rows, ("c0", "once", 10.0, 1.0)],
        "campaign_id string, channel string, dollar_spend double, conversions_attributed double",
    )
    skill_scores = dict(response.held_out_skill(observations).collect())
    assert skill_scores.keys() == curves.keys()
    assert skill_scores["bent"] > 0.8 and skill_scores["straight"] <= 0


def test_response_plan_lists_all_campaigns_and_allocates_net_budget(spark, odd_dir):
    plan = learning.response_curve_budget(spark, odd_dir)
    budgets = plan.groupBy("campaign_id", "status").agg(F.sum("proposed_dollar_spend"))
    assert_same_rows(
        budgets,
        [
            *[
                ("c1", "planned", 2000.3),
                ("c1", "unfunded", 0),
                (None, "planned", 80.64),
            ],
            *[("C2", "planned", 10), ("C2", "unfunded", 0)],
            *[
                (campaign, "no_budget", None)
                for campaign in ("c2", "unserved", "", "Start")
            ],
        ],
    )


def test_refund_reduces_allocated_budget(spark):
    spend = [("c", "A", 100.0), ("c", "B", -30.0), (None, "new", 5.0)]
    plan = response.optimize_budgets(
        make_df(
            spark, spend, "campaign_id string, channel string, dollar_spend double"
        ),
        make_df(
            spark,
            [],
            "campaign_id string, channel string, conversions_attributed double",
        ),
    )
    assert_same_rows(
        plan.select("channel", "proposed_dollar_spend", "spend_ratio", "extrapolated"),
        [("A", 70, 0.7, True), ("B", 0, None, None), ("new", 5, 1, True)],
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.logistic_channel_effects,
        learning.conversion_propensity,
        learning.media_mix_regression,
        learning.journey_clusters,
        learning.survival_attribution,
        learning.response_curve_budget,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
