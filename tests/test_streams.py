"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from operator import methodcaller

import pyarrow.parquet as pq
import pytest

from pathcredit import schemas
from pathcredit.operators import gold
from pathcredit.operators.days import filter_to_batch_days
from pathcredit.operators.refresh import JourneyStore
from pathcredit.plans import journeys_sql, markov_sql, streams, streams_sql
from pathcredit.sources.audit import AuditLog
from pathcredit.sources.datasets import read_touches
from pathcredit.sources.tables import version_of
from pathcredit.streaming import attribution, counters, ingest, journeys
from pathcredit.streaming.runner import read_parquet_stream
from tests.made_up import EDGE_CASE_BATCHES, EDGE_CASE_TOUCHES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    interrupt_at_every_write,
    touch,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a source folder and returns a stream reading it."""

    def write_batch(rows: list[tuple], schema: str = schemas.TOUCHES):
        file_index = len(list(tmp_path.iterdir()))
        temp_file = tmp_path / f"_{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, schema), temp_file)
        temp_file.rename(tmp_path / f"{file_index}.parquet")
        return read_parquet_stream(spark, str(tmp_path), schema)

    return write_batch


def split_alternating_rows(rows: list[tuple]) -> tuple[list, list]:
    rows = random.Random(4).sample(rows, len(rows))
    return rows[::2], rows[1::2]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (journeys.upsert_journeys, gold.journey_table, journeys_sql.USER_JOURNEYS),
        (
            journeys.credit_conversions,
            journeys.credited_conversions,
            streams_sql.STREAM_CONVERSION_CREDIT,
        ),
        (
            attribution.track_transitions,
            methodcaller("table", attribution.TRANSITIONS_TABLE),
            markov_sql.TRANSITION_MATRIX,
        ),
    ],
    ids=["journeys", "credit", "transitions"],
)
def test_stream_handles_out_of_order_data_and_restarts(
    warehouse, odd_dir, deliver, monkeypatch, job, table, statement
):
    first_batch, second_batch = split_alternating_rows(EDGE_CASE_TOUCHES)
    job(deliver(first_batch), warehouse).awaitTermination()
    stream_df = deliver(second_batch)
    interrupt_at_every_write(
        monkeypatch, lambda: job(stream_df, warehouse).awaitTermination()
    )
    assert_matches_sql(table(warehouse).read().drop("day"), odd_dir, statement)


@pytest.mark.parametrize("name", ["stream_attribution_refresh", "stream_campaign_cost"])
def test_interrupted_replay_resumes_from_warehouse_state(
    spark, warehouse, odd_dir, monkeypatch, name
):
    job = getattr(streams, name)
    result_df = interrupt_at_every_write(
        monkeypatch, lambda: job(spark, odd_dir, warehouse)
    )
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, warehouse, odd_dir, deliver, tmp_path
):
    rows = random.Random(5).sample(EDGE_CASE_TOUCHES, len(EDGE_CASE_TOUCHES))
    for file_index in range(5):
        deliver(rows[file_index::5])
    stream_df = read_parquet_stream(
        spark, str(tmp_path), schemas.TOUCHES, batch_bytes=1
    )
    attribution.track_transitions(stream_df, warehouse).awaitTermination()
    transitions_table = warehouse.table(attribution.TRANSITIONS_TABLE)
    assert transitions_table.history().count() == 5
    assert_matches_sql(transitions_table.read(), odd_dir, markov_sql.TRANSITION_MATRIX)


@pytest.mark.parametrize(
    ("job", "table", "columns", "expected"),
    [
        (
            journeys.credit_conversions,
            journeys.credited_conversions,
            ["uid", "converted_at", "channel"],
            [
                ("u", at(1), "A"),
                ("u", at(700), "late"),
                ("u", at(1000), None),
                ("v", at(701), "V"),
            ],
        ),
        (
            journeys.track_expiring_journeys,
            journeys.expiring_journeys,
            ["uid", "ended_at", "touches"],
            [("u", at(1), 2), ("u", at(700), 3), ("u", at(1000), 1), ("v", at(701), 2)],
        ),
    ],
    ids=["credit", "expiring"],
)
def test_unaffected_date_partitions_are_not_rewritten(
    warehouse, deliver, job, table, columns, expected
):
    batches = [
        [touch("u", 0, "A"), touch("u", 1, "B", 1)],
        [touch("u", 500, "C"), touch("v", 690, "V")],
        [touch("u", 700, "D", 1), touch("v", 701, "D", 1)],
        [touch(None, 3, "ignored")],
        [touch("u", 1000, "E", 1)],
        [touch("u", 600, "late")],
    ]
    for rows in batches:
        job(deliver(rows), warehouse).awaitTermination()
    stored_df = table(warehouse).read()
    files_table_name = table(warehouse).sql_name("_files")
    assert_same_rows(stored_df.select(*columns), expected)
    written_df = warehouse.spark.table(files_table_name).join(
        stored_df, "day", "left_semi"
    )
    last_writes = sorted(
        collect_tuples(written_df.groupBy("day").agg({"write_id": "max"}))
    )
    assert [version_of(write_id) for _, write_id in last_writes] == [0, 5, 4]


def test_micro_batch_ids_do_not_collide_with_batch_numbers(
    spark, warehouse, odd_dir, deliver
):
    first_batch, second_batch = split_alternating_rows(EDGE_CASE_TOUCHES)
    JourneyStore(warehouse).deliver(make_df(spark, first_batch), batch_no=0)
    journeys.upsert_journeys(deliver(second_batch), warehouse).awaitTermination()
    assert_matches_sql(
        spark.table("gold_user_journey"), odd_dir, journeys_sql.USER_JOURNEYS
    )


def test_interrupted_dedup_appends_new_touches_exactly_once(
    spark, warehouse, odd_dir, deliver, monkeypatch
):
    existing_df = read_touches(spark, odd_dir)
    for rows in split_alternating_rows(EDGE_CASE_BATCHES):
        stream_df = deliver(rows, schemas.TOUCH_BATCHES)
        interrupt_at_every_write(
            monkeypatch,
            lambda: ingest.add_new_touches(
                stream_df, warehouse, existing_df
            ).awaitTermination(),
        )
    added_df = warehouse.log(ingest.ADDED_TOUCHES_TABLE).read()
    assert_matches_sql(added_df, odd_dir, streams_sql.STREAM_TOUCH_DEDUP)


def test_daily_counts_are_idempotent_on_batch_replay(
    spark, warehouse, odd_dir, deliver, monkeypatch
):
    original_append = AuditLog.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped by the test")

    first_batch, second_batch = split_alternating_rows(EDGE_CASE_TOUCHES)
    counters.count_conversions(deliver(first_batch), warehouse).awaitTermination()
    stream_df = deliver(second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(AuditLog, "append", append_then_fail)
        counters.count_conversions(stream_df, warehouse).awaitTermination()
    counters.count_conversions(stream_df, warehouse).awaitTermination()
    counts_df = spark.table("conversions_by_date")
    assert_matches_sql(counts_df, odd_dir, streams_sql.STREAM_CONVERSIONS_BY_DATE)


def test_late_touch_merges_two_journeys_in_running_stream(spark, warehouse, deliver):
    stream_df = deliver([touch("u", 0, "A"), touch("u", 336, "C", 1)])
    query = journeys.track_expiring_journeys(
        stream_df, warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert spark.table("expiring_journeys").count() == 2
        deliver([touch("u", 168, "B")])
        query.processAllAvailable()
    finally:
        query.stop()
    merged_df = spark.table("expiring_journeys").select(
        "touches", "started_at", "last_touch.channel"
    )
    assert collect_tuples(merged_df) == [(3, at(0), "C")]


def test_late_touches_do_not_update_closed_hourly_windows(
    spark, warehouse, deliver, monkeypatch
):
    late_row = (2, *touch("u", 0.9, "A"))
    null_time_row = (2, *touch("u", None, "A"))
    batches = [
        [(1, *touch("u", 25, "A"))],
        [
            (1, *touch("u", 0.5, "A", 1)),
            late_row,
            null_time_row,
            (2, *touch("u", 1, "A")),
        ],
    ]
    for rows in batches:
        stream_df = deliver(rows, schemas.TOUCH_BATCHES)
        interrupt_at_every_write(
            monkeypatch,
            lambda: counters.monitor_channel_activity(
                stream_df, warehouse
            ).awaitTermination(),
        )
    assert_same_rows(
        warehouse.table(counters.CHANNEL_ACTIVITY_TABLE).read(),
        [(at(0), "A", 1, 1), (at(1), "A", 1, 0), (at(25), "A", 1, 0)],
    )
    assert_same_rows(
        warehouse.log(counters.LATE_TOUCHES_TABLE).read(), [late_row, null_time_row]
    )


def test_restart_ingests_only_new_export_files(spark, warehouse, tmp_path):
    def ingest_and_get_uids() -> list:
        ingest.ingest_exports(str(tmp_path), warehouse).awaitTermination()
        spark.catalog.refreshTable("bronze")
        return sorted(row.uid for row in spark.table("bronze").collect())

    (tmp_path / "a.csv").write_text("header\na,2025-03-03 00:00:00,click,TV,0\n")
    assert ingest_and_get_uids() == ingest_and_get_uids() == ["a"]
    (tmp_path / "b.csv").write_text("header\nb,2025-03-03 00:00:00,click,TV,0\n")
    assert ingest_and_get_uids() == ["a", "b"]


def test_history_is_filtered_to_batch_days_with_lookback(spark):
    days = [None, *range(1, 12)]
    history_df = make_df(
        spark, [touch(str(day), day and day * 24, "A") for day in days]
    )
    batch_df = make_df(
        spark, [touch("u", hours, "A") for hours in (95.9, 96, 216, None)]
    )
    retained_uids = {
        row.uid
        for row in filter_to_batch_days(history_df, batch_df, lookback_days=1).collect()
    }
    assert retained_uids == {"None", "2", "3", "4", "8", "9"}
