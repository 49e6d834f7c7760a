"""Tests for table write operations and recovery from interrupted writes."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from pathcredit.operators import gold
from pathcredit.operators.journeys import user_journeys
from pathcredit.operators.refresh import describe_files
from pathcredit.plans import attribution, ingest, journeys, journeys_sql, workflow
from pathcredit.sources import keyed, scratch, tables
from pathcredit.sources.audit import AuditLog, WriteProvenance, ProvenanceError
from pathcredit.sources.datasets import read_touches
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.warehouse import Warehouse
from tests.made_up import INCREMENTAL_BATCH, SEVEN_USERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    interrupt_at_every_write,
    collect_tuples,
    write_datasets,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_create_leaves_an_existing_table_untouched(spark, warehouse):
    warehouse.table("t").create(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert collect_tuples(
        warehouse.table("t").create(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    ) == [("a", 1)]


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.table("t").replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    warehouse.table("t").replace(spark.range(1))
    assert collect_tuples(spark.table("t")) == [(0,)]


def test_merge_upserts_rows_including_null_keys(spark, warehouse):
    table = warehouse.table("t")
    table.create(
        make_df(spark, [("kept", 1), ("replaced", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    for _ in range(2):
        table.merge(
            make_df(spark, [("replaced", 2), (None, 2), ("new", 2)], KEY_VALUE_SCHEMA),
            ["key"],
        )
        assert_same_rows(
            spark.table("t"), [("kept", 1), ("replaced", 2), (None, 2), ("new", 2)]
        )
    metrics_df = table.history().select(
        "operation", "rows_inserted", "rows_changed", "rows_total"
    )
    assert collect_tuples(metrics_df)[1:] == [("MERGE", 1, 2, 4), ("CREATE", 3, 0, 3)]


def test_failed_write_leaves_previous_version_readable(spark, warehouse):
    table = warehouse.table("t")
    table.create(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="repeat a key"):
        table.merge(make_df(spark, [("b", 1), ("b", 2)], KEY_VALUE_SCHEMA), ["key"])
    assert collect_tuples(spark.table("t")) == [("a", 1)]
    assert table.history().count() == 1


def test_run_deletes_own_stale_versions_and_lists_those_of_other_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr("pathcredit.sources.files._MADE_IN_THIS_RUN", set())
        warehouse.table("t", str(tmp_path)).replace(spark.range(1))
    for row_count in range(2, 7):
        warehouse.table("t", str(tmp_path)).replace(spark.range(row_count))
    assert sorted(tables.version_of(folder.name) for folder in tmp_path.glob("v*")) == [
        0,
        3,
        4,
        5,
    ]
    unused_folders = warehouse.table("t", str(tmp_path)).unused_folders()
    assert list(map(tables.version_of, unused_folders)) == [0]


@pytest.mark.parametrize(
    "stored_as", ["table in its folder", "table elsewhere", "files only"]
)
def test_externally_written_table_is_not_modified(spark, warehouse, odd_dir, stored_as):
    writer = make_df(spark, [("mine", 1)], KEY_VALUE_SCHEMA).write
    folder = warehouse.folder / "gold_attribution"
    if stored_as == "files only":
        writer.partitionBy("value").parquet(folder)
    else:
        path = folder if stored_as == "table in its folder" else f"{folder}_elsewhere"
        writer.option("path", path).saveAsTable("gold_attribution")
    assert collect_tuples(
        attribution.heuristic_attribution(spark, odd_dir, warehouse)
    ) == [("mine", 1)]
    with pytest.raises(FileExistsError, match="other means"):
        warehouse.table("gold_attribution").merge(
            make_df(spark, [("new", 2)], KEY_VALUE_SCHEMA), ["key"]
        )
    assert collect_tuples(spark.table("gold_attribution")) == [("mine", 1)]


def test_retried_append_is_idempotent(spark, warehouse, monkeypatch):
    warehouse.log("t").create(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    batch_df = make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)
    interrupt_at_every_write(
        monkeypatch, lambda: warehouse.log("t").append(batch_df, WriteProvenance(1))
    )
    assert_same_rows(warehouse.log("t").read(), [("a", 1), ("b", 2)])
    assert spark.table("t_files").count() == 3


def test_audit_records_row_counts_for_every_log_write(spark, warehouse):
    log = warehouse.log("t")
    for batch_no in (1, 2, 3):
        log.append(spark.range(10 * batch_no, 11 * batch_no), WriteProvenance(batch_no))
    assert log.withdraw(WriteProvenance(1)) == log.withdraw(WriteProvenance(1)) == 3
    assert_same_rows(spark.table("t"), [(20,), (21,), (30,), (31,), (32,)])
    assert_same_rows(log.as_of(1).select("id"), [(10,), (20,), (21,)])
    with pytest.raises(ProvenanceError, match="withdrawn"):
        log.append(spark.range(1), WriteProvenance(1))
    log.replace(spark.range(2))
    log.append(spark.range(5, 6), WriteProvenance(2))
    assert_same_rows(spark.table("t"), [(0,), (1,), (5,)])
    audit_query = (
        "SELECT operation, rows_inserted, rows_deleted, rows_total FROM t_audit"
    )
    assert collect_tuples(spark.sql(f"{audit_query} ORDER BY version")) == [
        *[("CREATE", 1, 0, 1), ("APPEND", 2, 0, 3), ("APPEND", 3, 0, 6)],
        *[("WITHDRAW", 0, 1, 5), ("REPLACE", 2, 5, 2), ("APPEND", 1, 0, 3)],
    ]
    with pytest.raises(TypeError, match="stored as a Log"):
        warehouse.table("t").read()


@pytest.mark.parametrize("begin", ["load", "create"], ids=["bucketed", "whole"])
def test_keyed_table_returns_latest_row_per_key(spark, warehouse, monkeypatch, begin):
    table = warehouse.keyed("t", ["key"])
    getattr(table, begin)(
        make_df(
            spark, [("kept", 1), ("gone", 1), ("back", 1), (None, 1)], KEY_VALUE_SCHEMA
        )
    )

    def upsert(rows, superseded_keys, batch_no):
        keys_df = make_df(spark, [(key,) for key in superseded_keys], "key string")
        table.upsert(
            make_df(spark, rows, KEY_VALUE_SCHEMA), keys_df, WriteProvenance(batch_no)
        )

    interrupt_at_every_write(
        monkeypatch, lambda: upsert([(None, 2)], [None, "gone", "back"], 1)
    )
    upsert([("back", 3)], [], 2)
    with pytest.raises(Exception, match="repeat a key"):
        upsert([("twice", 1), ("twice", 2)], [], 3)
    expected = [("kept", 1), ("back", 3), (None, 2)]
    for max_writes in (3, 2):
        monkeypatch.setattr(keyed, "MAX_WRITES", max_writes)
        table.compact_if_wasteful()
        assert_same_rows(spark.table("t"), expected)
    upsert([], [None], 3)
    assert_same_rows(table.cluster("key"), expected[:2])
    metric_columns = (
        "operation",
        "rows_inserted",
        "rows_changed",
        "rows_deleted",
        "rows_total",
    )
    assert collect_tuples(table.history().select(*metric_columns))[::-1] == [
        *[("CREATE", 4, 0, 0, 4), ("MERGE", 0, 1, 2, 2), ("MERGE", 1, 0, 0, 3)],
        *[("OPTIMIZE", 0, 0, 0, 3), ("MERGE", 0, 0, 1, 2), ("OPTIMIZE", 0, 0, 0, 2)],
    ]


def test_logs_with_same_name_in_different_folders_track_batches_separately(
    spark, tmp_path
):
    for folder, row_count in [("old", 5), ("new", 2)]:
        log = Warehouse(spark, str(tmp_path / folder), "moved").log("touch_log")
        assert [
            log.append(spark.range(row_count), WriteProvenance(batch_no))
            for batch_no in (7, 3, 7)
        ] == [0, 1, 0]
        assert spark.table("touch_log").count() == 2 * row_count


def test_conflicting_commit_of_same_version_is_rejected(spark, warehouse):
    table = warehouse.table("t")
    table.create(spark.range(1), WriteProvenance(request_id="first"))
    with pytest.raises(FileExistsError):
        AuditLog(spark, table.audit.folder.path).append(
            replace(table.latest(), request_id="second")
        )
    assert collect_tuples(table.history().select("request_id")) == [("first",)]


def test_clustering_preserves_rows_and_writes_disjoint_key_ranges(
    spark, warehouse, small_dir, monkeypatch
):
    monkeypatch.setattr(tables, "TARGET_FILE_BYTES", 16_000)
    table = warehouse.table("t")
    original_rows = collect_tuples(
        table.create(user_journeys(read_touches(spark, small_dir)).repartition(9))
    )
    assert_same_rows(table.cluster("uid"), original_rows)
    files = sorted(describe_files(table.read()).collect())
    assert 1 < len(files) <= 9
    assert sum(file.journeys for file in files) == len(original_rows)
    assert all(
        file.max_uid < next_file.min_uid for file, next_file in zip(files, files[1:])
    )


def test_cluster_by_user_returns_file_statistics(spark, tmp_path):
    data_dir = write_datasets(tmp_path, touches=SEVEN_USERS)
    assert collect_tuples(journeys.cluster_by_user(spark, data_dir)) == [
        (1, "u1", "u7", 7)
    ]


def test_ingest_rejects_non_empty_folder_and_reset_preserves_files(
    spark, odd_dir, tmp_path
):
    folder = str(tmp_path / "it's here")
    bronze_df = ingest.csv_ingest(spark, odd_dir, Warehouse(spark, folder, "shop"))
    rows = collect_tuples(bronze_df)
    assert spark.catalog.currentDatabase() == "shop"
    reset_warehouse = Warehouse(spark, folder, "shop", reset=True)
    assert not spark.catalog.tableExists("bronze")
    with pytest.raises(FileExistsError):
        ingest.csv_ingest(spark, odd_dir, reset_warehouse)
    registered_df = reset_warehouse.register("files", f"{folder}/bronze/appended")
    assert_same_rows(registered_df.select(bronze_df.columns), rows)
    bronze_df = gold.bronze(reset_warehouse).read().drop("date")
    assert_same_rows(reset_warehouse.table("copy").create(bronze_df), rows)
    assert_same_rows(reset_warehouse.table("copy").replace(bronze_df.limit(0)), [])


def test_reset_rejects_database_with_managed_tables(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "owner")
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="owns files"):
        Warehouse(spark, str(tmp_path), "owner", reset=True)
    assert spark.table("owner.managed").count() == 3


def test_preview_shows_malformed_fields_unparsed(spark, odd_dir):
    assert ingest.csv_preview(spark, odd_dir).count() == 5
    all_rows = collect_tuples(ingest.csv_preview(spark, odd_dir, records=100))
    assert ("d", "03/04/2025 10:00", "impression", "TV", "true") in all_rows
    assert len(all_rows) == 15


def test_ad_spend_insert_is_idempotent(spark, warehouse, odd_dir):
    first_result = collect_tuples(
        ingest.ad_spend_insert(spark, odd_dir, warehouse, "c1", 500, {"TV": 1})
    )
    assert_same_rows(
        ingest.ad_spend_insert(spark, odd_dir, warehouse, "c1", 500, {"TV": 1}),
        first_result,
    )
    assert [row[3:] for row in first_result if row[1] == 500] == [("TV", 1.0)]


def test_refresh_recovers_from_interruption_at_every_write(
    spark, tmp_path, monkeypatch
):
    batches = [(1, *row) for row in INCREMENTAL_BATCH]
    data_dir = write_datasets(tmp_path, touches=SEVEN_USERS, touch_batches=batches)

    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, str(tmp_path / "tables"), "stopped", reset=True)

    shares_df = interrupt_at_every_write(
        monkeypatch,
        lambda: attribution.attribution_refresh(spark, data_dir, reopen_warehouse()),
    )
    assert_same_rows(
        shares_df,
        [
            *[("first_touch", "A", 1.0), ("first_touch", "B", 0.33)],
            *[
                ("last_touch", "A", 0.25),
                ("last_touch", "B", 0.25),
                ("last_touch", "C", 0.5),
            ],
        ],
    )
    rerun_df = journeys.journey_upsert(spark, data_dir, reopen_warehouse())
    assert_matches_sql(rerun_df, data_dir, journeys_sql.JOURNEY_UPSERT)
    history_df = gold.journey_table(reopen_warehouse()).history()
    assert [row[:7] for row in collect_tuples(history_df.drop("finished_at"))] == [
        (1, "MERGE", 1, 1, 2, 0, 8),
        (0, "CREATE", None, 7, 0, 0, 7),
    ]
    assert history_df.where("finished_at IS NULL").isEmpty()


def test_workflow_populates_all_tables_and_views(spark, warehouse, odd_dir):
    workflow.attribution_workflow(spark, odd_dir, warehouse)
    names = """bronze user_journey_view gold_journey_parts attribution_view gold_attribution
        markov_state_transitions transition_matrix markov_chain_attribution_update gold_ad_spend
        exploded_gold_ad_spend base_conversion_rate conversions_by_date attribution_by_model_type
        cpa_summary spend_optimization_view spend_optimization_final"""
    assert [name for name in names.split() if spark.table(name).isEmpty()] == []


def test_scratch_path_is_under_checkpoint_dir(spark):
    folder = scratch.new_scratch_path(spark, "test")
    assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_staging_folder_cleanup_preserves_sibling_folders(spark):
    sibling_folder = StorageFolder(spark, scratch.new_scratch_path(spark, "test"))
    spark.range(1).write.parquet(sibling_folder.path)
    with scratch.staging_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
    assert (
        sibling_folder.holds_files() and not StorageFolder(spark, folder).holds_files()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
