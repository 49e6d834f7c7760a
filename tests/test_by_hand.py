"""Test every report on a small synthetic touch log against hand-computed results.

The journeys (* marks a conversion) are A B*, A, B A*, A A C*, C, B C and C. The incremental batch
appends C* to the second and a non-converting C to the third, and adds a new user with journey A*.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from pathcredit.cli import find_jobs
from tests.made_up import INCREMENTAL_BATCH, SEVEN_USERS
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at,
    collect_tuples,
    write_datasets,
)

BASE_DATE = BASE_TIME.date()
FIRST = "first_touch"
LAST = "last_touch"
MARKOV = "markov_chain"

TABLES = {
    "touches": SEVEN_USERS,
    "touch_batches": [(1, *row) for row in INCREMENTAL_BATCH],
    "ad_spend": [("c", 1000.0, {"A": 0.5, "B": 0.3, "Poster": 0.2}, at(1))],
    "visitors": [
        (uid, "north", "phone", at(0)) for uid in "u1 u2 u3 u4 u5 u6 u7 x y".split()
    ],
    "purchases": [(1, "u1", at(2), 100.0), (2, "u4", at(3), 30.0), (3, "x", at(3), 5.0)]
    * 2,
}

EXPECTED_SHARES = [
    *[(FIRST, "A", 0.67), (FIRST, "B", 0.33)],
    *[(LAST, channel, 0.33) for channel in "ABC"],
    *[(MARKOV, "A", 0.33), (MARKOV, "B", 0.36), (MARKOV, "C", 0.31)],
]
EXPECTED_GRAPH = {
    "Start": (["C", "B", "A"], [2 / 7, 2 / 7, 3 / 7]),
    "A": (["Null", "Conversion", "C", "B", "A"], [1 / 5] * 5),
    "B": (["Conversion", "C", "A"], [1 / 3] * 3),
    "C": (["Null", "Conversion"], [3 / 4, 1 / 4]),
}
MATRIX_HEADER = ["A", "B", "C", "Conversion", "Null"]
# After the batch and with cycles removed, the conversion probability from Start is 7/18: 7/36
# without A, 1/4 without B and 13/72 without C. Normalizing the removal effects 0.50, 0.36 and 0.54
# gives the Markov shares.
EXPECTED_SHARES_AFTER_BATCH = [
    *[(FIRST, "A", 1.0), (LAST, "A", 0.25), (LAST, "B", 0.25), (LAST, "C", 0.5)],
    *[(MARKOV, "A", 0.36), (MARKOV, "B", 0.26), (MARKOV, "C", 0.39)],
]

CASES = {
    "state_outflow": [("Start", 7), ("A", 5), ("B", 3), ("C", 4)],
    "transition_row_sums": [("Start", 7, 1), ("A", 5, 1), ("B", 3, 1), ("C", 4, 1)],
    "transition_graph": [(state, *edges) for state, edges in EXPECTED_GRAPH.items()],
    "transition_pivot": [
        ("Start", MATRIX_HEADER, [3 / 7, 2 / 7, 2 / 7, None, None]),
        ("A", MATRIX_HEADER, [1 / 5] * 5),
        ("B", MATRIX_HEADER, [1 / 3, None, 1 / 3, 1 / 3, None]),
        ("C", MATRIX_HEADER, [None, None, None, 1 / 4, 3 / 4]),
    ],
    "removal_graph": [
        ("C", "Start", ["Null", "B", "A"], EXPECTED_GRAPH["Start"][1]),
        ("C", "A", ["Null", "Conversion", "Null", "B", "A"], EXPECTED_GRAPH["A"][1]),
        ("C", "B", ["Conversion", "Null", "A"], EXPECTED_GRAPH["B"][1]),
    ],
    "conversion_horizon": [
        ("Start", 1, 0, 0, 1),
        ("Start", 2, 53 / 210, 63 / 210, 94 / 210),
    ],
    "base_conversion_rate": [(0, "Impression", 4, 57.1), (1, "Conversion", 3, 42.9)],
    "conversion_share": [("Impression", 57.1), ("Conversion", 42.9)],
    "conversions_by_date": [(3, "Conversion", BASE_DATE)],
    "budget_comparison": [
        *[("c", "A", "current_spending", 500), ("c", "A", "proposed_spending", 330)],
        *[("c", "B", "current_spending", 300), ("c", "B", "proposed_spending", 360)],
        ("c", "Poster", "current_spending", 200),
    ],
    "model_comparison": [
        ("A", 0.67, 0.33, 0.33, 2, 1, 1, 250, 500, 500, 500, 330),
        ("B", 0.33, 0.33, 0.36, 1, 1, 1, 300, 300, 300, 300, 360),
        ("C", None, 0.33, 0.31, None, 1, 1, *[None] * 5),
        ("Poster", *[None] * 9, 200, None),
    ],
    "linear_attribution": [("A", 5 / 3, 5 / 9), ("B", 1, 1 / 3), ("C", 1 / 3, 1 / 9)],
    "position_based_attribution": [
        ("A", 1.6, 1.6 / 3),
        ("B", 1, 1 / 3),
        ("C", 0.4, 0.4 / 3),
    ],
    # With a half-life of an hour the weights are 1:2 and 1:2:4.
    "time_decay_attribution": [
        ("A", 10 / 7, 10 / 21),
        ("B", 1, 1 / 3),
        ("C", 4 / 7, 4 / 21),
    ],
    "episode_attribution": [
        *[(FIRST, "A", 2, 2 / 3), (FIRST, "B", 1, 1 / 3)],
        *[(LAST, channel, 1, 1 / 3) for channel in "ABC"],
    ],
    "revenue_attribution": [
        *[(FIRST, "A", 2, 130), (LAST, "B", 1, 100), (LAST, "C", 1, 30)],
        *[
            ("linear", "A", 7 / 6, 70),
            ("linear", "B", 1 / 2, 50),
            ("linear", "C", 1 / 3, 10),
        ],
        *[(model, None, 1, 5) for model in (FIRST, LAST, "linear")],
    ],
    "campaign_attribution": [("c", *share) for share in EXPECTED_SHARES],
    "segment_attribution": [("north", "phone", *share) for share in EXPECTED_SHARES],
    "lookback_attribution": [
        *[(1, *share) for share in EXPECTED_SHARES],
        *[
            (0, model, channel, 0.33)
            for model in (FIRST, LAST, MARKOV)
            for channel in "ABC"
        ],
    ],
    "weekly_attribution_backfill": [(BASE_DATE, *share) for share in EXPECTED_SHARES],
    # Excludes the user with three touches.
    "cleaned_attribution": [
        *[(FIRST, "A", 0.67, 0.5), (FIRST, "B", 0.33, 0.5)],
        *[(LAST, "A", 0.33, 0.5), (LAST, "B", 0.33, 0.5), (LAST, "C", 0.33, None)],
    ],
    "attribution_shift": [
        *[(FIRST, "A", 0.67, 1, 0.33, "kept"), (FIRST, "B", 0.33, None, -0.33, "gone")],
        *[(LAST, channel, 0.33, 0.25, -0.08, "kept") for channel in "AB"],
        (LAST, "C", 0.33, 0.5, 0.17, "kept"),
    ],
    "stream_attribution_refresh": EXPECTED_SHARES_AFTER_BATCH,
    "portfolio_spend_plan": [
        *[("A", "both", 500, 0.33, 500, 330), ("B", "both", 300, 0.36, 300, 360)],
        *[
            ("C", "credited_only", 0, 0.31, 0, 310),
            ("Poster", "funded_only", 200, *[None] * 3),
        ],
    ],
    "campaign_cost_per_acquisition": [
        *[("c", "A", 500, FIRST, 2, 250), ("c", "B", 300, FIRST, 1, 300)],
        *[("c", "A", 500, model, 1, 500) for model in (LAST, MARKOV)],
        *[("c", "B", 300, model, 1, 300) for model in (LAST, MARKOV)],
    ],
    "campaign_spend_optimization": [
        ("c", "A", 0.5, 0.33, 0.66, 500, 330),
        ("c", "B", 0.3, 0.36, 1.2, 300, 360),
    ],
    "campaign_revenue_return": [
        *[
            ("c", "A", 0, 0, 500, 0),
            ("c", "B", 1, 100, 300, 1 / 3),
            ("c", "C", 1, 30, 0, None),
        ],
        *[("c", "Poster", 0, 0, 200, 0), (None, None, 1, 5, 0, None)],
    ],
    "campaign_budget_audit": [("c", 1, 0, 12, 7, 4, 1)],
    "stream_campaign_cost": [
        *[("c", "A", 5, 1, 500, 500), ("c", "B", 3, 1, 300, 300)],
        ("c", "C", 4, 1, None, None),
    ],
    "conversion_reconciliation": [
        *[("converted_once", 3, 3, 2), ("never_converted", 4, 0, 0)],
        ("no_journey", 0, 0, 1),
    ],
    "journey_changes": [
        ("u2", "gained", 1, 0, "A", "A", "A", "C"),
        ("u3", "lost", 1, 0, "B", "A", "B", "C"),
        ("u8", "inserted", 1, 0, None, None, "A", "A"),
    ],
    "conversion_by_journey_length": [
        (1, 1, 5, 2, 0.4),
        (2, 1, 1, 1, 1),
        (2, 2, 1, 0, 0),
    ],
    "channel_assists": [
        ("A", 3, 2, 1, 2, 0, 2),
        ("B", 2, 1, 1, 1, 0, 1),
        ("C", 1, 0, 1, 0, 0, 0),
    ],
    "channel_pair_lift": [("B", "C", 1, 0, 1, 0, 0)],
    "exposure_frequency_response": [
        *[("A", 1, 2, 1, 0.5), ("A", 2, 1, 1, 1)],
        *[("B", 1, 2, 1, 0.5), ("C", 1, 3, 0, 0)],
    ],
    "cohort_conversion_lag": [
        *[(BASE_DATE, "A", 0, 2, 3, 2 / 3), (BASE_DATE, "A", None, 1, 3, None)],
        *[
            (BASE_DATE, "B", 0, 1, 2, 1 / 2),
            (BASE_DATE, "B", None, 1, 2, None),
            (BASE_DATE, "C", None, 2, 2, None),
        ],
    ],
    "heavy_user_estimate": [
        (f"u{i}", count, count / 12) for i, count in enumerate([2, 1, 2, 3, 1, 2, 1], 1)
    ],
    "campaign_sales_lift": [("c", 7, 7, 2, 3.5, -1.5, 4 / 7)],
    # B is no longer the first touch of any converting journey, so its stale share is applied to
    # the current four conversions.
    "spend_report_refresh": [
        (1, "c", "A", 500, FIRST, 4, 125, None, False),
        (1, "c", "B", 300, FIRST, 1, 300, None, True),
    ],
    "delivery_rollback": [
        ("u2", "rebuilt", 1, 1, "A", "A", 0),
        ("u3", "rebuilt", 1, 2, "B", "A", 1),
        ("u8", "deleted", 1, 0, None, None, None),
    ],
}
OPTIONS = {
    "conversion_horizon": {"horizon": 2},
    "time_decay_attribution": {"half_life_days": 1 / 24},
    "lookback_attribution": {"windows": (0, 1)},
    "cleaned_attribution": {"max_touches": 2},
}
# Filters for jobs whose expected rows above cover only a subset of the output.
RESULT_FILTERS = {
    "removal_graph": "removed_channel = 'C'",
    "conversion_horizon": "state = 'Start'",
    "cleaned_attribution": f"attribution_model != '{MARKOV}'",
    "attribution_shift": f"attribution_model != '{MARKOV}'",
    "spend_report_refresh": f"attribution_model = '{FIRST}'",
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently in separate sessions and yield futures by test name."""
    data_dir = write_datasets(tmp_path_factory.mktemp("by hand"), **TABLES)
    jobs = find_jobs()

    def run_job(name: str) -> list[tuple]:
        result = jobs[name](spark.newSession(), data_dir, **OPTIONS.get(name, {}))
        return collect_tuples(result.where(RESULT_FILTERS.get(name, "true")))

    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_job_by_hand"
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            item.name: pool.submit(run_job, **item.callspec.params) for item in selected
        }


@pytest.mark.parametrize("name", CASES)
def test_job_by_hand(request, results, name):
    assert_same_rows(results[request.node.name].result(), CASES[name])


def test_order_selection_matches_hand_computed_log_loss(spark, tmp_path):
    # The held-out user's journey is Start, C, Null; training has 19 transitions into 5 states.
    data_dir = write_datasets(
        tmp_path, touches=[*SEVEN_USERS, ("ud", *SEVEN_USERS[-1][1:])]
    )
    zero_order_loss = -math.log(4.1 / 19.5)
    first_order_loss = -(math.log(2.1 / 7.5) + math.log(3.1 / 4.5)) / 2
    result = find_jobs()["markov_order_selection"](spark, data_dir, max_order=1)
    assert_same_rows(result, [(0, 1, 2, zero_order_loss), (1, 4, 2, first_order_loss)])
