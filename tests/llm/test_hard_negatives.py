"""Test hard negative mining against brute-force ranking of all rows for each anchor."""

import math
import random
from itertools import chain, count, islice, product

import pytest
from pyspark.sql import functions as F

from pathcredit.llm.hard_negatives import MiningConfig, Pair, mine_hard_negatives
from pathcredit.llm.tables import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_triplets(rows, anchor_stride):
    valid_vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id, (query, anchor_label) in valid_vectors.items():
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (
                -max(min(math.sumprod(query, vector), 2**63 - 1), -(2**63)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_vectors.items()
            if vec_id != anchor_id and len(vector) == len(query)
        )
        for positive_score, positive_id in [
            (-negated_score, vec_id)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ][:5]:
            negatives = [
                (vec_id, positive_score, -negated_score)
                for negated_score, vec_id, same_label in ranked
                if not same_label
                and 80 * positive_score <= -100 * negated_score <= 100 * positive_score
            ]
            yield from (
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(negatives[:5], 1)
            )


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(tile_rows=30, tile_anchors=25)],
    ids=["one tile", "many tiles"],
)
def test_handles_edge_case_rows_and_tied_scores(spark, mining):
    rng = random.Random(1)

    def make_vector():
        return [rng.choice([-0.5, -0.001, 0.0, 0.25, 0.3, 0.5]) for _ in range(3)]

    rows = [(n, make_vector(), rng.choice([0, 0, 0, 1, 2])) for n in range(-30, 150)]
    rows += [(n, [0.5, 0.5, 0.5], n % 2) for n in range(200, 290)] + [rows[30]] * 2
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    rows += [(300 + 3 * n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (330, make_vector(), None),
        (None, make_vector(), 0),
        (333, make_vector(), 7),
    ]
    rows += [
        (336, [1e12, 1.0, -3.0], 1),
        (337, [9e11, 0.0, 5.0], 2),
        (338, [3e38, 0.0, 0.0], 1),
    ]
    rows += [
        (339, [], 0),
        (340, [], 0),
        (341, [], 1),
        (342, [1.0], 5),
        (343, [-1.0], 5),
    ]
    rows += [(344, [-1.0], 6), (2**62 + 2, make_vector(), 1)]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    triplets_df = mine_hard_negatives(
        with_conflicting_columns(vectors_df), F.col("vec_id") % 3 == 0, mining
    )
    assert_same_rows(
        triplets_df, list(brute_force_triplets(collect_tuples(vectors_df), 3))
    )


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    vectors_df = read_table(spark, medium_dir, "embeddings")
    expected = list(brute_force_triplets(collect_tuples(vectors_df), 10))
    assert expected
    triplets_df = mine_hard_negatives(
        vectors_df, F.col("vec_id") % 10 == 0, MiningConfig(tile_rows=200)
    )
    assert_same_rows(triplets_df, expected)


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert mine_hard_negatives(
        make_df(spark, [], VECTORS_SCHEMA), F.lit(True)
    ).isEmpty()
    vectors_df = make_df(spark, [(n, [1.0], n % 2) for n in range(4)], VECTORS_SCHEMA)
    assert mine_hard_negatives(vectors_df, F.lit(None).cast("boolean")).isEmpty()


def test_keys_sort_by_anchor_then_descending_score_then_id():
    boundary_values = [-(2**63), -1, 0, 255, 256, 2**63 - 1]
    pairs = [
        Pair(*key, False)
        for key in product(boundary_values, boundary_values[::-1], boundary_values)
    ]
    assert (
        list(map(Pair.unpacked, sorted(pair.packed() for pair in pairs[::-1]))) == pairs
    )


def test_triplets_are_yielded_lazily():
    infinite_pairs = chain(
        [Pair(1, 1000, 2, True)], (Pair(1, 999 - n, 10 + n, False) for n in count())
    )
    expected = [(1, 2, n + 1, 10 + n, 1000, 999 - n) for n in range(5)]
    assert list(islice(MiningConfig().triplets(infinite_pairs), 5)) == expected
