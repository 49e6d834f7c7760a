"""Test that the cost of an incremental batch scales with its users, not with warehouse size."""

import pyarrow.parquet as pq
import pytest

from pathcredit.operators import gold, journeys
from pathcredit.operators.refresh import JourneyStore, build_rollback_report
from pathcredit.operators.running_tally import IncrementalCounts
from pathcredit.operators.tally import tally
from pathcredit.operators.touch_log import MAX_TRACKED_USERS
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming import ingest
from pathcredit.streaming.runner import read_parquet_stream
from tests.support import (
    assert_same_rows,
    at,
    count_rows_read,
    sum_stage_metrics,
    collect_tuples,
)


def visits(spark, num_users, each=3, day=0):
    """Generate ``each`` synthetic touches per user for the first ``num_users`` users."""
    return spark.range(num_users * each).selectExpr(
        f"md5(string(id % {num_users})) AS uid",
        f"timestamp_seconds({at(24 * day).timestamp():.0f} + id div {num_users} * 40000) AS time",
        f"chr(65 + (id % {num_users} + id div {num_users}) % 5) AS channel",
        f"int(id % {num_users} % 7 = 0) AS conversion",
    )


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_unaffected_users_do_not_increase_written_or_shuffled_rows(cluster):
    batch = visits(cluster, 2 * MAX_TRACKED_USERS, each=1, day=9)
    metrics = []
    for num_users in (10_000, 20_000):
        warehouse = Warehouse.scratch(cluster)
        store = JourneyStore(warehouse).start(visits(cluster, num_users))
        counts = IncrementalCounts(warehouse, store.log)
        counts.follow()

        def apply_batch():
            counts.follow(store.deliver(batch, 1))

        metrics.append(
            sum_stage_metrics(
                cluster, apply_batch, "outputRecords", "shuffleWriteRecords"
            )
        )
    (written_small, shuffled_small), (written_large, shuffled_large) = metrics
    assert written_large == written_small < 2.1 * batch.count()
    # The number of partial aggregates varies slightly with how the batch is partitioned.
    assert shuffled_large == pytest.approx(shuffled_small, abs=50)
    all_touches = visits(cluster, num_users).union(batch)
    assert_same_rows(store.journeys.read(), journeys.user_journeys(all_touches))
    assert_same_rows(counts.table.read(), tally(all_touches))


def test_deduplication_does_not_shuffle_touch_log(cluster, tmp_path):
    select_exprs = "*", "'click' AS interaction", "string(NULL) AS campaign_id"
    existing = visits(cluster, 20_000).selectExpr(*select_exprs)
    duplicates = visits(cluster, 50).selectExpr(*select_exprs)
    late_touches = duplicates.selectExpr(
        "nullif(md5(uid), md5(md5('0'))) AS uid", "* EXCEPT (uid)"
    )
    duplicates.union(late_touches).union(late_touches).write.parquet(
        str(tmp_path / "landed")
    )
    stream = read_parquet_stream(
        cluster, str(tmp_path / "landed"), late_touches.schema.toDDL()
    )
    warehouse = Warehouse.scratch(cluster)
    jvm_context = cluster.sparkContext._jsc.sc()

    def get_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    upcast_touches = existing.withColumn(
        "conversion", existing.conversion.cast("bigint")
    )
    bytes_before = get_shuffle_bytes()
    ingest.add_new_touches(stream, warehouse, upcast_touches).awaitTermination()
    assert get_shuffle_bytes() - bytes_before < 5 * existing.count()
    added = warehouse.log(ingest.ADDED_TOUCHES_TABLE).read()
    assert_same_rows(added, late_touches.select(added.columns))


def test_initial_journey_parts_reuse_log_bucketing(cluster):
    touches = visits(cluster, 500, each=10)
    store = JourneyStore(Warehouse.scratch(cluster), in_parts=True)
    store.log.start(touches)
    assert sum_stage_metrics(cluster, store.follow, "shuffleWriteRecords")[0] < 2 * 500
    assert_same_rows(store.journeys.read(), journeys.build_journey_parts(touches))


def test_initial_counts_reuse_log_bucketing(cluster):
    warehouse = Warehouse.scratch(cluster)
    touches = visits(cluster, 2000)
    counts = IncrementalCounts(warehouse, gold.touch_log(warehouse))
    counts.log.start(touches)
    assert sum_stage_metrics(cluster, counts.follow, "shuffleWriteRecords")[0] < 500
    assert_same_rows(counts.table.read(), tally(touches))


def test_rollback_report_does_not_shuffle_unaffected_users(cluster):
    store = JourneyStore(Warehouse.scratch(cluster), in_parts=True).start(
        visits(cluster, 5000)
    )
    report = build_rollback_report(visits(cluster, 40, each=1), store.journeys.read())
    assert sum_stage_metrics(cluster, report.collect, "shuffleWriteRecords")[0] < 500
    assert (
        collect_tuples(report.select("action", "remaining_touches"))
        == [("rebuilt", 3)] * 40
    )


def test_reads_latest_journeys_without_shuffle(cluster, capsys):
    store = JourneyStore(Warehouse.scratch(cluster)).start(visits(cluster, 100))
    store.deliver(visits(cluster, 10, day=9), 1)
    store.journeys.read().explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("open_log", [gold.touch_log, gold.bronze])
def test_small_batch_avoids_full_log_scan(spark, warehouse, open_log):
    store = JourneyStore(warehouse, log=open_log(warehouse)).start(
        visits(spark, 100_000)
    )
    batch = visits(spark, 3, each=1, day=9)
    assert count_rows_read(spark, lambda: store.deliver(batch, 1)) < 300_000 / 20
    assert collect_tuples(store.journeys.history().select("rows_changed"))[0] == (3,)

    # Too many uids for page-level lookups, and each falls within every file's min/max range.
    new_user_touches = visits(spark, 60, each=1).selectExpr(
        "md5(uid) AS uid", "* EXCEPT (uid)"
    )
    assert count_rows_read(spark, lambda: store.deliver(new_user_touches, 2)) < 1000
    file = (
        store.log.delivery(store.log.audit.at(0))
        .inputFiles()[0]
        .removeprefix("file://")
    )
    uids = pq.ParquetFile(file).read(["uid"])["uid"].to_pylist()
    assert uids == sorted(uids)
