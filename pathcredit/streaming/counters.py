"""Streaming aggregations by day, by campaign and channel, and by hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathcredit.functions.clock import MICROS_PER_HOUR, period, utc_hour
from pathcredit.operators.reports import conversions_by_date
from pathcredit.operators.spend import total_spend
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming.runner import STREAM, create_stream_writer

CONVERSIONS_BY_DATE_TABLE = "conversions_by_date"
CAMPAIGN_COST_TABLE = "campaign_cost"
CHANNEL_ACTIVITY_TABLE = "channel_activity"
LATE_TOUCHES_TABLE = "late_touches"
BATCH_CLOCKS_TABLE = "delivery_clocks"

_COUNT_EXPRS = ("count(*) AS touches", "count_if(conversion = 1) AS conversion_events")


def count_conversions(
    stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily conversion counts. Late events update the count for their event date.

    State is one count per date, so no watermark is needed. Merging the totals is idempotent.
    """
    table = warehouse.table(CONVERSIONS_BY_DATE_TABLE)
    provenance = WriteProvenance(source=f"the {STREAM} of touches")
    table.require_source(provenance.source)
    writer = create_stream_writer(
        conversions_by_date(stream), warehouse, CONVERSIONS_BY_DATE_TABLE, interval
    )
    update_writer = writer.outputMode("update")
    return update_writer.foreachBatch(
        lambda batch_df, _: table.merge(batch_df, ["date"], provenance)
    ).start()


def track_campaign_cost(
    stream: DataFrame,
    warehouse: Warehouse,
    spend: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain touch count, conversion count and cost per conversion by campaign and channel."""
    table = warehouse.table(CAMPAIGN_COST_TABLE)
    key_cols = ["campaign_id", "channel"]

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        costs_df = counts_df.join(total_spend(spend), key_cols, "left").selectExpr(
            "*", "try_divide(dollar_spend, conversion_events) AS cost_per_conversion"
        )
        if table.has(WriteProvenance(batch_id, STREAM)):
            # Consume the replayed micro-batch: Spark only commits aggregation state once it is read.
            counts_df.write.format("noop").mode("append").save()
        table.merge(costs_df, key_cols, WriteProvenance(batch_id, STREAM))

    totals_df = stream.groupBy(*key_cols).agg(*map(F.expr, _COUNT_EXPRS))
    update_writer = create_stream_writer(
        totals_df, warehouse, CAMPAIGN_COST_TABLE, interval
    ).outputMode("update")
    return update_writer.foreachBatch(process_batch).start()


def monitor_channel_activity(
    stream: DataFrame,
    warehouse: Warehouse,
    grace_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Count touches per channel and hour, quarantining late touches and those with a null time.

    An hourly window closes once an earlier source batch (``batch_no``) has a touch ``grace_hours``
    past its end. Spark's built-in watermark would silently drop late rows and depend on how source
    batches are grouped into micro-batches, so each source batch's max event time is stored instead.
    """
    activity_table = warehouse.table(CHANNEL_ACTIVITY_TABLE)
    late_touch_log = warehouse.log(LATE_TOUCHES_TABLE)
    max_time_log = warehouse.log(BATCH_CLOCKS_TABLE)
    batch_window = Window.orderBy(F.col("batch_no").cast("bigint"))
    preceding_window = batch_window.rangeBetween(Window.unboundedPreceding, -1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if activity_table.has(provenance := WriteProvenance(batch_id, STREAM)):
            return
        max_times_df = batch_df.groupBy("batch_no").agg(
            F.expr("max(unix_micros(time)) AS latest")
        )
        max_time_log.append(
            max_times_df.withColumn("micro_batch", F.lit(batch_id)), provenance
        )
        watermarks_df = (
            max_time_log.read()
            .withColumn(
                "cutoff",
                F.max("latest").over(preceding_window) - grace_hours * MICROS_PER_HOUR,
            )
            .where(F.col("micro_batch") == batch_id)
            .agg(F.expr("map_from_entries(collect_list(struct(batch_no, cutoff)))"))
        )
        watermark = F.try_element_at(watermarks_df.scalar(), F.col("batch_no"))
        is_late = (
            (period("time", MICROS_PER_HOUR) + 1) * MICROS_PER_HOUR <= watermark
        ).eqNullSafe(True)
        is_rejected = F.col("time").isNull() | is_late
        late_touch_log.append(batch_df.where(is_rejected), provenance)

        counts_df = (
            batch_df.where(~is_rejected)
            .groupBy(utc_hour("time").alias("hour_start"), "channel")
            .agg(*map(F.expr, _COUNT_EXPRS))
        )
        if activity_table.exists():
            combined_df = counts_df.unionByName(activity_table.read())
            counts_df = (
                combined_df.groupBy("hour_start", "channel")
                .sum()
                .toDF(*combined_df.columns)
            )
        activity_table.replace(counts_df, provenance)

    return (
        create_stream_writer(stream, warehouse, CHANNEL_ACTIVITY_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )
