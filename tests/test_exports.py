"""Tests for CSV exports: date partitioning, malformed lines and incremental loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pathcredit.operators import gold, journeys
from pathcredit.operators.attribution import compute_attribution
from pathcredit.operators.tally import tally
from pathcredit.plans import ingest, ingest_sql, workflow, workflow_sql
from pathcredit.sources.audit import WriteProvenance, ProvenanceError
from pathcredit.sources.csv_exports import read_exports
from pathcredit.sources.warehouse import Warehouse
from tests.made_up import EDGE_CASE_SPEND
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_read,
    interrupt_at_every_write,
    collect_tuples,
    write_datasets,
)

# Synthetic exports; some lines are intentionally malformed.
WEEKLY_EXPORTS = {
    "week 1.csv": [
        "a,2025-03-03 23:59:59,click,Mail,0",
        "b,2025-03-04 00:00:00,click,TV,1",
    ],
    "site [2]/50%+{more}.csv": [
        "a,2025-03-10 08:00:00,click,Web,1",
        "b,n/a,click,App,0",
    ],
}


def export(export_dir, name, lines):
    (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (export_dir / name).write_text("\n".join(["header", *lines]))
    return str(export_dir)


def test_date_filter_prunes_partitions(spark, warehouse, empty_dir, tmp_path, capsys):
    for name, lines in WEEKLY_EXPORTS.items():
        exports = export(tmp_path, name, lines)
        loaded = ingest.csv_ingest(
            spark, empty_dir, warehouse, append=True, exports=exports
        )
        assert_same_rows(loaded, read_exports(spark, exports))
        filtered = spark.table("bronze").where("date = DATE'2025-03-04'").select("uid")
        filtered.explain("formatted")
        plan = capsys.readouterr().out.splitlines()
        assert any(
            "2025-03-04" in line for line in plan if line.startswith("PartitionFilters")
        )
        assert collect_tuples(filtered) == [("b",)]
    assert collect_tuples(
        spark.table("bronze").where("date IS NULL").select("channel")
    ) == [("App",)]


def test_append_parses_batch_once_and_tracks_heavy_users(
    spark, warehouse, tmp_path, short_legs
):
    parse_count = spark.sparkContext.accumulator(0)
    bronze = gold.bronze(warehouse)

    @F.udf("string")
    def count_parse(uid):
        parse_count.add(1)
        return uid

    lines = [f"robot,2025-03-0{day} 12:00:00,click,Mail,0" for day in range(3, 7)]
    touches = read_exports(spark, export(tmp_path, "robot.csv", lines))
    for batch_no in (1, 2):
        bronze.append(
            touches.withColumn("uid", count_parse("uid")), WriteProvenance(batch_no)
        )
    assert parse_count.value == 2 * len(lines)
    assert bronze.latest().frequent_users == [
        {"uid": "robot", "touches": 8, "heavy_since": 1}
    ]


def test_malformed_lines_in_custom_dir_are_captured_verbatim(
    spark, warehouse, empty_dir, tmp_path
):
    time = "2025-03-03T10:00:00Z"
    malformed = {
        f' Ünï ,{time},click,"a, ""b"""': "missing_fields",
        f'"a",{time},click,TV,1,': "extra_fields",
        "a, ,click,TV,1.0,,x": "extra_fields,bad_time,bad_conversion",
        f"a,{time},click,TV,2147483648": "bad_conversion",
        "# resumed\tat 10:00, sorry ": "missing_fields,bad_time",
        "header": "missing_fields",
    }
    valid = [",,,,", 'a,"",click,"x,y,z",""', f"a,{time},click,TV,-7", "", "  "]
    name = list(WEEKLY_EXPORTS)[1]
    exports = export(tmp_path, name, [*malformed, *valid, *malformed])
    for _ in range(2):
        rejects = ingest.csv_reject_capture(spark, empty_dir, warehouse, exports)
        assert_same_rows(rejects, [(name, *row) for row in malformed.items()] * 2)
        assert_same_rows(
            spark.table("bronze").drop("date"), read_exports(spark, exports)
        )


def test_bronze_retains_malformed_rows(spark, warehouse, odd_dir):
    ingest.csv_reject_capture(spark, odd_dir, warehouse)
    assert_matches_sql(
        spark.table("bronze").drop("date"), odd_dir, ingest_sql.CSV_INGEST
    )


def test_new_export_is_merged_into_workflow_tables(spark, warehouse, odd_dir, tmp_path):
    first, second = WEEKLY_EXPORTS.items()
    workflow.attribution_workflow(spark, odd_dir, warehouse, export(tmp_path, *first))
    exports = export(tmp_path, *second)
    result = workflow.csv_export_refresh(spark, odd_dir, warehouse, exports)
    assert_same_rows(
        result.where("attribution_model = 'first_touch'").drop(
            "attribution_model", "mean_cpa"
        ),
        [(1, "TV", 1, 1, 2, 2), (2, "TV", 1, 2, 4, 2)]
        + [(2, channel, 0.5, 1, 4, 2) for channel in ("App", "Mail")],
    )
    parts = gold.journey_table(warehouse, in_parts=True)
    expected = journeys.user_journeys(read_exports(spark, exports))
    assert_same_rows(journeys.merge_journey_parts(parts.read()), expected)
    provenance = (
        gold.bronze(warehouse).provenance_of(parts).select("operation", "deliveries")
    )
    assert_same_rows(provenance, [("CREATE", [1]), ("MERGE", [1, 2])])
    daily_counts = spark.table("conversions_by_date").select("date", "count")
    assert_same_rows(daily_counts, [(date(2025, 3, 4), 1), (date(2025, 3, 10), 1)])

    def rerun_refresh():
        return workflow.csv_export_refresh(spark, odd_dir, warehouse, exports)

    assert count_rows_read(spark, rerun_refresh) < 10
    assert_same_rows(rerun_refresh(), result)
    export(tmp_path, first[0], ["c,,,,"])
    with pytest.raises(ProvenanceError, match="week 1.csv has changed"):
        rerun_refresh()


def test_refresh_resumes_from_tables_built_from_multiple_loads(
    spark, warehouse, odd_dir, tmp_path
):
    for name, lines in WEEKLY_EXPORTS.items():
        ingest.csv_ingest(
            spark, odd_dir, warehouse, True, export(tmp_path, name, lines)
        )
    workflow.attribution_workflow(spark, odd_dir, warehouse, keep_bronze=True)
    exports = export(tmp_path, "late.csv", ["a,2025-03-01 00:00:00,click,TV,0"])
    result = workflow.csv_export_refresh(spark, odd_dir, warehouse, exports)
    assert_same_rows(
        result.select("delivery_no", "touches").distinct(), [(2, 4), (3, 5)]
    )
    expected = compute_attribution(tally(read_exports(spark, exports)))
    assert expected.exceptAll(spark.table("gold_attribution")).isEmpty()


def test_refresh_recovers_from_interruption_at_every_write(
    spark, tmp_path, monkeypatch
):
    pairs = [
        (name, line)
        for name, lines in WEEKLY_EXPORTS.items()
        for line in ["header", *lines]
    ]
    lines = [(line_no, *row) for line_no, row in enumerate(pairs)]
    data_dir = write_datasets(tmp_path, touch_lines=lines, ad_spend=EDGE_CASE_SPEND)

    def job():
        warehouse = Warehouse(spark, str(tmp_path / "tables"), "exports", reset=True)
        return workflow.csv_export_refresh(
            spark, data_dir, warehouse, str(tmp_path / "exports")
        )

    for name in sorted(WEEKLY_EXPORTS):
        export(tmp_path / "exports", name, WEEKLY_EXPORTS[name])
        result = (
            job()
            if name == min(WEEKLY_EXPORTS)
            else interrupt_at_every_write(monkeypatch, job)
        )
    assert_matches_sql(result, data_dir, workflow_sql.CSV_EXPORT_REFRESH)
