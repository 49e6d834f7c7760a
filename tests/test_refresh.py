"""Tests for incremental refresh cost, batch rollback and reporting from stored tables."""

import random
from itertools import count

import pytest

from pathcredit import schemas
from pathcredit.cli import main
from pathcredit.operators import gold, journeys
from pathcredit.operators.attribution import compute_attribution
from pathcredit.operators.audiences import campaign_audience_overlap
from pathcredit.operators.refresh import JourneyStore, AttributionStore
from pathcredit.operators.running_tally import IncrementalCounts
from pathcredit.operators.tally import build_path_parts, tally
from pathcredit.plans import ingest, spend, workflow, workflow_sql
from pathcredit.sources.audit import AuditLog, WriteProvenance
from pathcredit.sources.warehouse import Warehouse
from tests.made_up import INCREMENTAL_BATCH, EDGE_CASE_TOUCHES, SEVEN_USERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    count_rows_read,
    interrupt_at_every_write,
    touch,
    collect_tuples,
    make_journey_touches,
    write_datasets,
)

BUDGET = [("c", 1000.0, {"A": 0.5, "B": 0.5}, at(0))]


def generate_skewed_touches(spark, num_rows=300_000):
    """Generate 30 days of synthetic touches, a third of which share one uid."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, 'shared', string(id % 9000)) AS uid",
        f"timestamp_seconds({at(0).timestamp():.0f} + id * 30 * 86400 div {num_rows}) AS time",
        "'impression' AS interaction",
        "chr(65 + id % 7) AS channel",
        "int(id % 11 = 0) AS conversion",
        "'c' AS campaign_id",
    )


def test_batch_reads_and_sorts_only_affected_days(spark, warehouse, monkeypatch):
    touches = generate_skewed_touches(spark)
    batch = make_df(spark, [touch("shared", 100, "late"), touch("1", 800, "new")])
    store = JourneyStore(warehouse).start(touches)
    sorted_row_counts = []
    original_daily_pieces = journeys.daily_pieces

    def spy_daily_pieces(touches):
        sorted_row_counts.append(touches.count())
        return original_daily_pieces(touches)

    monkeypatch.setattr(journeys, "daily_pieces", spy_daily_pieces)
    assert count_rows_read(spark, lambda: store.deliver(batch, 1)) < 100_000
    assert sorted_row_counts == [100_000 // 30 + 1]
    assert_same_rows(
        store.journeys.read(), journeys.user_journeys(touches.union(batch))
    )


def test_recount_uses_only_boundary_rows_of_unaffected_days(spark, warehouse):
    counts = IncrementalCounts(warehouse, gold.touch_log(warehouse))
    counts.follow(counts.log.start(generate_skewed_touches(spark)))
    counts.log.append(
        make_df(spark, [touch("shared", 100, "late")]), WriteProvenance(1)
    )
    (change,) = counts.log.changes(after=0)
    assert counts.surroundings(change).count() == 100_000 // 30 + 2 * 29


def test_row_size_is_bounded_for_skewed_uid(spark, warehouse):
    touches = generate_skewed_touches(spark, 180_000)
    sizes = build_path_parts(touches).selectExpr(
        "size(split(path, ' > ')) - 1 AS steps"
    )
    assert collect_tuples(sizes.selectExpr("max(steps)", "sum(steps)")) == [
        (1000, 180_000 + 6001)
    ]
    workflow.build_tables(
        touches, make_df(spark, BUDGET, schemas.AD_SPEND_SCHEMA), warehouse
    )
    sizes = spark.table("gold_journey_parts").selectExpr(
        "size(visiting_order) AS touches"
    )
    assert collect_tuples(sizes.selectExpr("max(touches)", "sum(touches)")) == [
        (1000, 180_000)
    ]
    assert not spark.catalog.tableExists("gold_user_journey")


def test_rollback_matches_recompute_without_batch(spark, warehouse, short_legs):
    rows = random.Random(1).sample(EDGE_CASE_TOUCHES, len(EDGE_CASE_TOUCHES))
    initial, later_batch = rows[:250], rows[400:]
    bad_batch = [
        *rows[250:400],
        *initial[:20],
        *make_journey_touches("only here", ["Gone"] * 9, converts=True),
    ]
    store = AttributionStore(warehouse).start(make_df(spark, initial))
    store.deliver(make_df(spark, bad_batch), 5)
    store.deliver(make_df(spark, later_batch), 6)
    for _ in range(2):
        assert_same_rows(AttributionStore(warehouse).withdraw(5), bad_batch)

    remaining = make_df(spark, initial + later_batch)
    assert_same_rows(store.log.read().drop("date"), remaining)
    assert_same_rows(
        journeys.merge_journey_parts(store.journeys.read()),
        journeys.user_journeys(remaining),
    )
    assert_same_rows(store.attribution.read(), compute_attribution(tally(remaining)))
    writes = collect_tuples(store.journeys.history().select("operation", "batch_no"))
    assert writes == [("WITHDRAW", 5), ("MERGE", 6), ("MERGE", 5), ("CREATE", None)]
    with pytest.raises(LookupError):
        store.withdraw(7)


@pytest.mark.parametrize("name", ["spend_report_refresh", "delivery_rollback"])
def test_job_recovers_from_interruption_at_every_write(
    spark, tmp_path, monkeypatch, name
):
    batches = [(1, *row) for row in INCREMENTAL_BATCH]
    data_dir = write_datasets(
        tmp_path, touches=SEVEN_USERS, touch_batches=batches, ad_spend=BUDGET
    )

    def job():
        warehouse = Warehouse(spark, str(tmp_path / "tables"), name, reset=True)
        return getattr(workflow, name)(spark, data_dir, warehouse)

    result = interrupt_at_every_write(monkeypatch, job)
    assert_matches_sql(result, data_dir, getattr(workflow_sql, name.upper()))


def test_workflow_can_be_rerun_after_interruptions(
    spark, warehouse, odd_dir, monkeypatch
):
    original_append = AuditLog.append
    for fail_at in (0, 1, 3, 9):
        write_counter = count()

        def failing_append(audit, write):
            if next(write_counter) == fail_at:
                raise InterruptedError
            original_append(audit, write)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(AuditLog, "append", failing_append)
            workflow.attribution_workflow(spark, odd_dir, warehouse, keep_bronze=True)
    assert gold.bronze(warehouse).history().count() == 1
    result = workflow.attribution_workflow(spark, odd_dir, warehouse)
    assert_matches_sql(result, odd_dir, workflow_sql.ATTRIBUTION_WORKFLOW)


def test_reports_include_custom_exports_and_inserted_campaign(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pathcredit.cli.build_session", lambda cores: spark)
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/a.csv").write_text(
        "header\na,2025-03-03 00:00:00,click,Video,1\nb,2025-03-03 00:00:00,click,Video,1\n"
    )

    def run(job, *options):
        main(
            [
                job,
                empty_dir,
                f"--warehouse={tmp_path / 'tables'}",
                "--database=own",
                *options,
            ]
        )

    def assert_reports_match(budget):
        costs = spark.table("cpa_summary").select(
            "campaign_id", "channel", "cpa_in_dollars"
        )
        assert collect_tuples(costs) == [("spring", "Video", budget / 10)] * 3
        plan = spark.table("spend_optimization_final").where(
            "spending = 'proposed_spending'"
        )
        assert collect_tuples(plan) == [
            ("spring", "Video", "proposed_spending", budget)
        ]

    exports_arg = f"--exports={tmp_path / 'exports'}"
    run("csv_ingest", exports_arg)
    run("ad_spend_insert", "--campaign-id=spring", "--budget=500")
    run("cost_per_acquisition")
    run("budget_comparison")
    assert_reports_match(500)
    run("new_campaign_plan", "--keep-bronze", "--campaign-id=spring", "--budget=700")
    assert_reports_match(700)


def test_reports_use_stored_attribution_instead_of_raw_log(spark, warehouse, empty_dir):
    store = AttributionStore(warehouse).start(make_df(spark, SEVEN_USERS))
    store.deliver(make_df(spark, INCREMENTAL_BATCH), 1)
    ingest.ad_spend_insert(spark, empty_dir, warehouse, "c", 1000, {"A": 1})
    costs = spend.cost_per_acquisition(spark, empty_dir, warehouse)
    assert ("c", "A", 1000, "first_touch", 4, 250) in collect_tuples(costs)


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_audience_overlap_matches_brute_force(spark, monkeypatch, min_shared):
    monkeypatch.setattr("pathcredit.operators.audiences.CAMPAIGNS_PER_BLOCK", 4)
    rng = random.Random(2)
    users = [str(i) for i in range(40)]
    audiences = {
        f"c{i}": {"everywhere", *rng.choices(users, range(1, 41), k=rng.randint(0, 14))}
        for i in range(30)
    }
    rows = [
        touch(uid, 0, "A", 0, name) for name, uids in audiences.items() for uid in uids
    ] * 2
    expected = [
        (
            a,
            b,
            len(users_a),
            len(users_b),
            shared,
            shared / len(users_a),
            shared / len(users_b),
        )
        for a, users_a in audiences.items()
        for b, users_b in audiences.items()
        if a < b and (shared := len(users_a & users_b)) >= min_shared
    ]
    assert_same_rows(
        campaign_audience_overlap(make_df(spark, rows), min_shared), expected
    )
