"""Streaming jobs that maintain per-user tables and accept arbitrarily late touches.

State lives in the warehouse tables because keyed streaming state would have to hold a high-volume
user's entire history in a single value indefinitely.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathcredit.functions.clock import MICROS_PER_DAY, day_number, period
from pathcredit.functions.ordering import first_touch, last_touch
from pathcredit.operators import gold
from pathcredit.operators.days import get_distinct_days, filter_to_batch_days
from pathcredit.operators.journeys import AD, TRACEABLE
from pathcredit.operators.refresh import JourneyStore
from pathcredit.operators.revenue import join_latest_touch
from pathcredit.operators.skew import join_lookup
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.keyed import KeyedTable
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming.runner import STREAM, create_stream_writer

EXPIRING_JOURNEYS_TABLE = "expiring_journeys"
CREDITED_CONVERSIONS_TABLE = "credited_conversions"
AD_LOG_TABLE = "ad_log"


def expiring_journeys(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of :func:`track_expiring_journeys`, sorted by journey end ``day``."""
    return warehouse.keyed(
        EXPIRING_JOURNEYS_TABLE, ["day", "uid", "ended_at"], bucket_by=["uid"]
    )


def credited_conversions(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of :func:`credit_conversions`, sorted by conversion ``day``."""
    return warehouse.keyed(CREDITED_CONVERSIONS_TABLE, ["day", "uid", "converted_at"])


def upsert_journeys(
    stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to the warehouse's touch log and journey table."""
    store = JourneyStore(warehouse, feed=STREAM)
    gold.require_source(warehouse, store.log.source)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.deliver(batch_df, batch_id)
        store.journeys.compact_if_wasteful()

    return (
        create_stream_writer(stream, warehouse, gold.JOURNEYS_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )


def track_expiring_journeys(
    stream: DataFrame,
    warehouse: Warehouse,
    silence_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize touches into journeys that end after more than ``silence_days`` of inactivity.

    Touches in a tumbling window of that length always share a journey, so they are pre-aggregated
    into spans. Spans and the user's existing journeys are then merged unless a longer gap separates
    them. Raw touches need not be retained, and each user has at most one span per window. Only
    recent journeys are read, and only changed ones are written.
    """
    table = expiring_journeys(warehouse)
    max_gap_micros = silence_days * MICROS_PER_DAY

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(provenance := WriteProvenance(batch_id, STREAM)):
            return
        table.compact_if_wasteful()
        touches_df = batch_df.where(TRACEABLE)
        spans_df = touches_df.groupBy(
            "uid", period("time", max_gap_micros).alias("period")
        ).agg(
            F.expr("min(time) AS started_at"),
            F.expr("max(time) AS ended_at"),
            F.expr("count(*) AS touches"),
            F.expr("count_if(conversion = 1) AS conversion_events"),
            first_touch().alias("first_touch"),
            last_touch().alias("last_touch"),
        )
        spans_df = materialize(
            spans_df.drop("period").withColumn("stored", F.lit(False))
        )
        if table.exists():
            first_day = spans_df.agg(F.min(day_number("started_at"))).first()[0]
            recent_df = table.read().where(
                F.col("day") >= F.lit(first_day) - silence_days
            )
            affected_df = recent_df.join(
                spans_df.select("uid").distinct(), "uid", "left_semi"
            ).drop("day")
            spans_df = materialize(
                spans_df.unionByName(affected_df.withColumn("stored", F.lit(True)))
            )
        merged_df = materialize(_merge_spans(spans_df, max_gap_micros))
        existing_df = spans_df.where("stored")
        join_keys = ["uid", "ended_at", "touches"]
        end_day = day_number("ended_at").alias("day")
        changed_df = merged_df.join(existing_df, join_keys, "left_anti").select(
            *merged_df.columns, end_day
        )
        table.upsert(
            changed_df,
            existing_df.join(merged_df, join_keys, "left_anti").select("*", end_day),
            provenance,
        )

    return (
        create_stream_writer(stream, warehouse, EXPIRING_JOURNEYS_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )


def credit_conversions(
    stream: DataFrame,
    warehouse: Warehouse,
    lookback_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Attribute each conversion to the user's latest ad within the lookback window.

    Each micro-batch attributes its own conversions and recomputes existing ones that its ads could
    affect. Only the relevant days are read, and only those conversions are written.
    """
    table = credited_conversions(warehouse)
    ad_log = warehouse.log(AD_LOG_TABLE)
    event_period = period("time", lookback_days * MICROS_PER_DAY)

    def filter_to_nearby_periods(
        df: DataFrame, reference_df: DataFrame, offset: int
    ) -> DataFrame:
        """Keep rows whose user is in ``reference_df`` in the same period or at period + ``offset``."""
        periods = F.explode(F.array(event_period, event_period - offset)).alias(
            "period"
        )
        lookup_df = reference_df.select("uid", periods).distinct()
        with_period_df = df.withColumn("period", event_period)
        matched_df = join_lookup(
            with_period_df, lookup_df, ["uid", "period"], "left_semi", nulls_match=False
        )
        return matched_df.drop("period")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(provenance := WriteProvenance(batch_id, STREAM)):
            return
        table.compact_if_wasteful()
        ads_df = batch_df.where(f"{TRACEABLE} AND {AD} AND channel IS NOT NULL")
        ad_log.append(
            ads_df.select("uid", "time", "channel", "campaign_id"), provenance
        )
        pending_df = batch_df.where(f"{TRACEABLE} AND conversion = 1").select(
            "uid", "time"
        )
        if table.exists():
            affected_days = {
                day + offset
                for day in get_distinct_days(ads_df)
                for offset in range(lookback_days + 1)
            }
            previous_df = table.read().where(F.col("day").isin(affected_days))
            previous_df = previous_df.selectExpr("uid", "converted_at AS time")
            pending_df = pending_df.unionByName(
                filter_to_nearby_periods(previous_df, ads_df, -1)
            )
        pending_df = materialize(pending_df.distinct())
        candidates_df = filter_to_nearby_periods(
            filter_to_batch_days(ad_log.read(), pending_df, lookback_days),
            pending_df,
            1,
        )
        credited_df = join_latest_touch(
            pending_df,
            materialize(candidates_df),
            ["channel", "campaign_id"],
            lookback_days,
        ).selectExpr(
            "uid",
            "time AS converted_at",
            "touch.channel",
            "touch.campaign_id",
            "touch.time AS ad_time",
        )
        updates_df = credited_df.withColumn("day", day_number("converted_at"))
        existing_df = table.read() if table.exists() else updates_df.limit(0)
        keys_df = pending_df.select(day_number("time"), "uid", "time").toDF(*table.key)
        replaced_df = existing_df.where(
            F.col("day").isin(get_distinct_days(pending_df))
        ).join(keys_df, table.key, "left_semi")
        table.upsert(updates_df, replaced_df, provenance)

    return (
        create_stream_writer(stream, warehouse, CREDITED_CONVERSIONS_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )


def _merge_spans(spans_df: DataFrame, max_gap_micros: int) -> DataFrame:
    user_window = Window.partitionBy("uid").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_journey = (
        f"unix_micros(started_at) - unix_micros(heard_until) > {max_gap_micros}"
    )
    return (
        spans_df.withColumn("heard_until", prev_max_end)
        .withColumn("journey", F.expr(f"count_if({is_new_journey})").over(user_window))
        .groupBy("uid", "journey")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(touches) AS touches"),
            F.expr("sum(conversion_events) AS conversion_events"),
            F.expr("min(first_touch) AS first_touch"),
            F.expr("max(last_touch) AS last_touch"),
        )
        .drop("journey")
    )
