"""Check that jobs in a reused warehouse either match a fresh run or raise a clear error."""

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pathcredit.cli import main
from pathcredit.operators import gold, journeys, stored_paths
from pathcredit.operators.refresh import JourneyStore
from pathcredit.plans import attribution, markov, markov_sql, spend, spend_sql, workflow
from pathcredit.sources.audit import ProvenanceError
from pathcredit.sources.datasets import read_touches
from pathcredit.sources.warehouse import Warehouse
from tests.made_up import INCREMENTAL_BATCH, SEVEN_USERS
from tests.support import (
    JOBS,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    get_reference_sql,
    interrupt_at_every_write,
    touch,
    collect_tuples,
    write_datasets,
)

# First job -> (follow-up jobs that return their usual rows, those that raise ProvenanceError).
JOB_ORDERINGS = {
    "journey_upsert": (
        "spend_report_refresh attribution_refresh stored_model_report markov_attribution_merge",
        "stream_journey_upsert stream_attribution_refresh csv_export_refresh new_campaign_plan",
    ),
    "user_journeys": ("journey_upsert table_history", "attribution_workflow"),
    "attribution_refresh": (
        "stored_model_report delivery_rollback journey_upsert",
        "spend_report_refresh markov_attribution_merge campaign_append",
    ),
    "spend_report_refresh": (
        "attribution_refresh delivery_rollback spend_report_refresh",
        "csv_export_refresh",
    ),
    "delivery_rollback": (
        "delivery_rollback",
        "journey_upsert spend_report_refresh attribution_refresh stored_model_report",
    ),
    "new_campaign_plan": (
        "new_campaign_plan csv_reject_capture",
        "spend_report_refresh attribution_refresh table_history delivery_rollback user_journeys "
        "heuristic_attribution csv_export_refresh",
    ),
    "conversions_by_date": ("", "stream_conversions_by_date"),
}
JOB_PAIRS = [
    (first, second, refused)
    for first, follow_ups in JOB_ORDERINGS.items()
    for refused, names in zip((False, True), follow_ups)
    for second in names.split()
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    records = ["header", "x,2025-03-03 00:00:00,click,B,1"]
    return write_datasets(
        tmp_path_factory.mktemp("shared"),
        touches=SEVEN_USERS,
        touch_batches=[
            *((1, *row) for row in INCREMENTAL_BATCH),
            (2, *touch("u5", 99, "B", 1)),
        ],
        touch_lines=[(n, f"{n // 2}.csv", records[n % 2]) for n in range(4)],
        ad_spend=[("c", 1000.0, {"A": 0.5, "B": 0.3, "C": 0.2}, at(0))],
    )


def reopen_warehouse(spark, warehouse_dir) -> Warehouse:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Warehouse(session, str(warehouse_dir), f"shared_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Run each first job once, then run each second job on a copy of the resulting warehouse."""
    root = tmp_path_factory.mktemp("orders")
    pool = ThreadPoolExecutor(5)

    def run(name: str, warehouse_dir: Path) -> None:
        warehouse = reopen_warehouse(spark, warehouse_dir)
        result = JOBS[name](warehouse.spark, data_dir, warehouse)
        assert_matches_sql(result, data_dir, get_reference_sql(name))

    def run_after(first: str, second: str) -> None:
        first_futures[first].result()
        run(second, shutil.copytree(root / first, root / f"{first} {second}"))

    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    pairs = [
        (item.callspec.params["first"], item.callspec.params["second"])
        for item in tests
    ]
    first_futures = {
        first: pool.submit(run, first, root / first) for first in dict(pairs)
    }
    yield {pair: pool.submit(run_after, *pair) for pair in pairs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("first", "second", "refused"), JOB_PAIRS)
def test_second_job_matches_sql_or_raises_provenance_error(
    outcomes, first, second, refused
):
    if refused:
        assert isinstance(outcomes[first, second].exception(), ProvenanceError)
    else:
        outcomes[first, second].result()


def test_different_input_dir_raises_provenance_error(
    spark, warehouse, data_dir, odd_dir
):
    attribution.markov_attribution_merge(spark, data_dir, warehouse)
    for job in attribution.attribution_refresh, spend.cost_per_acquisition:
        with pytest.raises(ProvenanceError, match="shared"):
            job(spark, odd_dir, warehouse)
    costs = spend.cost_per_acquisition(spark, data_dir, warehouse)
    assert_matches_sql(costs, data_dir, spend_sql.COST_PER_ACQUISITION)


def test_new_session_reports_from_gold_tables_only(spark, data_dir, tmp_path):
    source = reopen_warehouse(spark, tmp_path / "first")
    attribution.attribution_refresh(source.spark, data_dir, source)
    with pytest.raises(FileNotFoundError, match="gold_ad_spend"):
        workflow.stored_model_report(source.spark, "nowhere", source, report_only=True)
    gold.get_budget_log(source).create(
        spark.read.parquet(f"{data_dir}/ad_spend.parquet")
    )

    for name in gold.JOURNEYS_TABLE, gold.ATTRIBUTION_TABLE, gold.AD_SPEND_TABLE:
        shutil.copytree(tmp_path / "first" / name, tmp_path / "gold only" / name)
    replica = reopen_warehouse(spark, tmp_path / "gold only")
    for _ in range(2):
        report = workflow.stored_model_report(
            replica.spark, "nowhere", replica, report_only=True
        )
        assert_matches_sql(report, data_dir, get_reference_sql("stored_model_report"))
    assert gold.journey_table(replica).latest().version == 2
    matrix = collect_tuples(replica.spark.table("transition_matrix"))
    assert_same_rows(
        markov.transition_matrix(replica.spark, "nowhere", replica), matrix
    )
    assert replica.spark.table("markov_state_transitions").count() == sum(
        row[2] for row in matrix
    )

    JourneyStore(source).deliver(make_df(source.spark, INCREMENTAL_BATCH), 3)
    with pytest.raises(ProvenanceError, match="different deliveries"):
        workflow.stored_model_report(source.spark, "nowhere", source, report_only=True)


@pytest.mark.parametrize("part_touches", [None, 1, 3])
def test_transitions_from_stored_journeys_match_raw_log(spark, odd_dir, part_touches):
    touches = read_touches(spark, odd_dir)
    if part_touches:
        stored = journeys.build_journey_parts(touches, part_touches)
    else:
        stored = journeys.user_journeys(touches)
    transitions = stored_paths.state_transitions(stored)
    counts = stored_paths.transition_counts(stored)
    assert_matches_sql(transitions, odd_dir, markov_sql.STATE_TRANSITIONS)
    assert_matches_sql(counts, odd_dir, markov_sql.TRANSITION_COUNTS)


def test_append_is_idempotent_and_keeps_existing_budgets(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pathcredit.cli.build_session", lambda cores: spark)

    def append(input_dir: str, request_id: str) -> list[tuple]:
        db_args = [f"--warehouse={tmp_path}", "--database=requests", "--reset"]
        campaign_args = [
            "--budget=80",
            '--channel-shares={"A": 1}',
            "--start=2025-03-03",
        ]
        main(
            [
                "campaign_append",
                input_dir,
                *db_args,
                *campaign_args,
                f"--request-id={request_id}",
            ]
        )
        return collect_tuples(spark.table("gold_ad_spend").drop("channel_spend"))

    before = append(data_dir, "first")
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("gold_ad_spend/**/*.parquet")
    }
    after = interrupt_at_every_write(
        monkeypatch, lambda: append("no input is read", "First")
    )
    assert_same_rows(after, [*before, ("second_campaign", 80, at(0))])
    assert len(after) == 3 and all(
        file.stat().st_mtime_ns == mtimes[file] for file in mtimes
    )
    assert (
        spark.table("spend_optimization_view").where("dollar_spend = 80").count() == 2
    )
