"""Test channel name normalization against a pure-Python reference implementation."""

import unicodedata
from collections import Counter

import pytest

from pathcredit.plans import ingest
from pathcredit.sources.datasets import read_dataset
from tests.made_up import EDGE_CASE_SPEND, EDGE_CASE_TOUCHES
from tests.support import assert_same_rows, touch, collect_tuples, write_datasets

WHITE_SPACE = "".join(
    set(filter(str.isspace, map(chr, range(0x3001)))) - set("\x1c\x1d\x1e\x1f")
)
SPELLINGS = [
    "Straße",
    "STRASSE",
    "ｔｖ",
    "\x1cTV",
    "　tv\x85",
    "ﬁlm",
    "ſ" * 600,
    "S" * 600,
]
CHANNEL_SPEND_SPLIT = {
    "FILM": 0.25,
    "Mail": None,
    "film ": 0.5,
    "MAIL": None,
    "tv": 0.1,
    "TV": None,
}
BUDGETS = [
    ("all", 1.0, CHANNEL_SPEND_SPLIT, None),
    ("unlogged", 1.0, {"poster": 0.5, "Poster": 0.5}, None),
]


def brute_force_normalize_channels(touches, budgets):
    raw_touch_counts = Counter(row[3] for row in touches if row[3] is not None)
    raw_budget_counts = Counter(name for row in budgets for name in row[2] or {})
    canonical_by_key = {}
    canonical_names = {None: None}
    for spelling in sorted(
        raw_touch_counts | raw_budget_counts,
        key=lambda name: (-raw_touch_counts[name], name),
    ):
        normalized_key = (
            unicodedata.normalize("NFKC", spelling).casefold().strip(WHITE_SPACE)
        )
        canonical_names[spelling] = canonical_by_key.setdefault(
            normalized_key, spelling
        )

    def merge_spend_split(split):
        groups = {canonical_names[spelling]: [] for spelling in split}
        for spelling, fraction in split.items():
            groups[canonical_names[spelling]] += [] if fraction is None else [fraction]
        return [
            (name, sum(fractions) if fractions else None)
            for name, fractions in groups.items()
        ]

    touches = [(*row[:3], canonical_names[row[3]], *row[4:]) for row in touches]
    budgets = [
        (*row[:2], None if row[2] is None else merge_spend_split(row[2]), row[3])
        for row in budgets
    ]
    touch_counts = Counter(row[3] for row in touches)
    budget_counts = Counter(name for row in budgets for name, _ in row[2] or [])
    report = [
        (
            spelling,
            name,
            raw_touch_counts[spelling],
            raw_budget_counts[spelling],
            touch_counts[name],
            budget_counts[name],
        )
        for spelling, name in canonical_names.items()
        if spelling is not None
    ]
    return report, touches, budgets


@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_normalizes_channel_names_in_touches_and_budgets(
    spark, warehouse, tmp_path, short_legs, filled
):
    touches = filled * [
        *EDGE_CASE_TOUCHES,
        *(touch("u", 1, name) for name in SPELLINGS),
    ]
    budgets = filled * [*EDGE_CASE_SPEND, *BUDGETS]
    data_dir = write_datasets(tmp_path, touches=touches, ad_spend=budgets)
    report, touches, budgets = brute_force_normalize_channels(touches, budgets)

    output_dir = str(tmp_path / "once")
    rerun_dir = str(tmp_path / "twice")
    assert_same_rows(
        ingest.channel_name_unification(spark, data_dir, warehouse, output_dir), report
    )
    rerun_report = ingest.channel_name_unification(
        spark, output_dir, warehouse, rerun_dir
    )
    assert rerun_report.where("spelling != channel").isEmpty()
    for folder in output_dir, rerun_dir:
        assert_same_rows(read_dataset(spark, folder, "touches"), touches)
        stored = collect_tuples(read_dataset(spark, folder, "ad_spend"))
        assert sorted(repr(row[:3]) for row in stored) == sorted(
            repr(row[:3]) for row in budgets
        )
