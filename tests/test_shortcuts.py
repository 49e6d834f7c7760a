"""Tests that optimizations which avoid enumerating subsets and subsequences give exact results."""

from collections import Counter
from itertools import combinations, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pathcredit.operators import sequences, weighted
from tests import brute_force as slow
from tests.made_up import SEVEN_USERS
from tests.support import assert_same_rows, make_df, touch, make_journey_touches

channel_lists = st.lists(st.sampled_from("ABC"), max_size=14)


def subsequences(channels: list[str], lengths: range) -> set[tuple]:
    return {seq for length in lengths for seq in combinations(channels, length)}


def test_shapley_values_equal_mean_marginal_contribution(spark):
    rows = [
        *SEVEN_USERS,
        *make_journey_touches("a", "ABDB", True),
        *make_journey_touches("b", "E"),
        touch("c", 0, None, 1),
    ]
    channel_sets = [
        set(j.channels) for j in slow.journeys(rows) if j.converts and j.channels
    ]
    orderings = list(permutations("ABCDE"))
    shapley_values = Counter()
    for ordering in orderings:
        coalition_values = [
            sum(channels <= set(ordering[:size]) for channels in channel_sets)
            for size in range(6)
        ]
        for channel, before, after in zip(
            ordering, coalition_values, coalition_values[1:]
        ):
            shapley_values[channel] += (after - before) / len(orderings)
    expected = [
        (channel, value, value / len(channel_sets))
        for channel, value in shapley_values.items()
    ]
    assert_same_rows(weighted.shapley_attribution(make_df(spark, rows)), expected)


@given(channel_lists, channel_lists, st.integers(1, 4))
def test_compressing_chunks_preserves_subsequences(first, second, max_length):
    concatenated = sequences.compress_sequence(
        first, max_length
    ) + sequences.compress_sequence(second, max_length)
    lengths = range(1, max_length + 1)
    compressed = sequences.compress_sequence(concatenated, max_length)
    assert subsequences(compressed, lengths) == subsequences(first + second, lengths)


def test_compress_sequence_bounds_output_length():
    assert len(sequences.compress_sequence(list("ABC" * 100_000), 4)) == 12


@pytest.mark.parametrize("top", [1, 3])
def test_top_conversion_paths_ranks_long_journeys_correctly(spark, short_legs, top):
    rows = (
        make_journey_touches("a", "AB", True)
        + make_journey_touches("b", "AB", True)
        + make_journey_touches("c", "Z", True)
    )
    rows += make_journey_touches(
        "padded", ["A", *[None] * 20, "B"]
    ) + make_journey_touches("long", "x" * 20, True)
    ranking = [
        (1, "A > B", 3, 2, 2 / 3),
        (2, "Z", 1, 1, 1),
        (3, " > ".join("x" * 20), 1, 1, 1),
    ]
    assert_same_rows(
        sequences.top_conversion_paths(make_df(spark, rows), top), ranking[:top]
    )


def test_frequent_sequences_can_span_multiple_chunks(spark, short_legs, monkeypatch):
    monkeypatch.setattr(sequences, "LEGS_PER_MERGE", 3)
    rows = make_journey_touches(
        "long", "A" + "x" * 40 + "B" + "x" * 40 + "C", True
    ) + make_journey_touches("short", "ABC", True)
    expected = [(list(seq), 2, 1.0) for seq in subsequences(list("ABC"), range(2, 4))]
    assert_same_rows(sequences.mine_frequent_sequences(make_df(spark, rows)), expected)
