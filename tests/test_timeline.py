"""Tests that splitting skewed keys into chunks preserves running values and bounds chunk size."""

import random

import pytest
from pyspark.sql import functions as F

from pathcredit.operators import skew, timeline
from pathcredit.operators.timeline import CHUNK, Timeline
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "uid string, time int, value string"


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    uids = ["heavy"] * 10 + [None] * 4 + [f"light {i}" for i in range(30)]
    rows = [
        (
            rng.choice(uids),
            rng.choice([None, *range(9)]),
            rng.choice([None, None, "a", "b", "c"]),
        )
        for _ in range(300)
    ]
    return rows + [("heavy", 4, None)] * 23 + [("heavy", 6, "b")] * 17


def compute_running_values(rows: list[tuple]) -> list[tuple]:
    expected = []
    for uid in {row[0] for row in rows}:
        user_rows = [row for row in rows if row[0] == uid]
        user_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        for index, row in enumerate(user_rows):
            preceding = [
                value for _, _, value in user_rows[:index] if value is not None
            ]
            following = [
                value for _, _, value in user_rows[index + 1 :] if value is not None
            ]
            rank = len({time for _, time, _ in user_rows[: index + 1]})
            first_value, last_value, next_value = (
                [*values, None][0] for values in (preceding, preceding[::-1], following)
            )
            is_last = index == len(user_rows) - 1
            recent_values = [*preceding[::-1], None, None, None][:3]
            expected.append(
                (
                    *row,
                    first_value,
                    last_value,
                    next_value,
                    len(preceding),
                    recent_values,
                    is_last,
                    rank,
                )
            )
    return expected


def scan(rows):
    return Timeline(rows, order=["time", "value"]).scan(
        first=timeline.first_before("value"),
        last=timeline.last_before("value"),
        upcoming=timeline.next_after("value"),
        count=timeline.sum_before("length(value)"),
        recent=timeline.last_n_before("value", 3),
        closes=timeline.is_last(),
        rank=timeline.dense_rank("time"),
    )


@pytest.mark.parametrize("heavy_rows", [1, 7, 50_000])
def test_running_values_are_independent_of_chunking(spark, short_legs, heavy_rows):
    spark.conf.set(skew.HEAVY_ROWS_SETTING, heavy_rows)
    rows = generate_skewed_rows()
    assert_same_rows(scan(make_df(spark, rows, SCHEMA)), compute_running_values(rows))


@pytest.mark.parametrize("broadcast_keys", [1000, 2])
def test_all_heavy_keys_are_split_when_max_listed_keys_is_exceeded(
    spark, short_legs, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = generate_skewed_rows()
    split = skew.split_heavy_keys(make_df(spark, rows, SCHEMA), ["uid"])
    assert split.light.groupBy("uid").count().where("count > 5").isEmpty()
    assert split.light.isEmpty() == (broadcast_keys == 2)
    assert_same_rows(scan(split), compute_running_values(rows))


def test_join_distributes_heaviest_key_when_max_listed_keys_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    session = spark.newSession()
    session.conf.set(skew.HEAVY_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 30_000, 1, 1).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS uid"
    )
    lookup_df = skewed_df.distinct().selectExpr("uid", "coalesce(uid, -1) AS partner")
    joined_df = skew.join_lookup(skewed_df, lookup_df, ["uid"], "left")
    partition_counts = collect_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(F.expr("count_if(partner = -1)"))
    )
    assert (
        sum(size for _, size in partition_counts) == 10_000
        and max(size for _, size in partition_counts) < 2500
    )
    assert joined_df.where("partner = coalesce(uid, -1)").count() == 30_000


@pytest.mark.parametrize("input_partitions", [1, 8])
def test_duplicate_rows_of_heavy_key_are_split_into_bounded_chunks(
    spark, input_partitions
):
    skewed_df = spark.range(0, 900_000, 1, input_partitions).selectExpr(
        "IF(id % 3 = 0, 'shared', string(id)) AS uid", "0 AS time", "'a' AS value"
    )
    chunked_timeline = Timeline(skewed_df, order=["time", "value"])
    chunk_sizes = [
        size for _, size in collect_tuples(chunked_timeline.legs.groupBy(CHUNK).count())
    ]
    assert sum(chunk_sizes) == 300_000
    assert max(chunk_sizes) <= skew.DEFAULT_HEAVY_ROWS
    numbered_df = chunked_timeline.scan(number=timeline.sum_before("1")).where(
        "uid = 'shared'"
    )
    assert numbered_df.agg(F.count_distinct("number"), F.max("number")).first() == (
        300_000,
        299_999,
    )
    partition_id = F.spark_partition_id().alias("task")
    partition_counts_df = numbered_df.groupBy(partition_id).agg(
        F.count_if(F.col("number") >= 0)
    )
    assert max(size for _, size in collect_tuples(partition_counts_df)) <= 100_000


@pytest.mark.parametrize("nulls_match", [True, False])
def test_join_lookup_matches_heavy_and_light_keys(spark, short_legs, nulls_match):
    rows = generate_skewed_rows()
    lookup_values = {"heavy": 1, None: 2, "light 3": 3, "absent": 4}
    lookup_df = make_df(spark, list(lookup_values.items()), "uid string, partner int")
    joined_df = skew.join_lookup(
        make_df(spark, rows, SCHEMA), lookup_df, ["uid"], "left", nulls_match
    )
    if not nulls_match:
        del lookup_values[None]
    assert_same_rows(joined_df, [(*row, lookup_values.get(row[0])) for row in rows])
