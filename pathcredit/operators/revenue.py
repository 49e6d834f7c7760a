"""Attribute purchases and their revenue to the touches within a lookback window.

Joining purchases to touches on uid would be quadratic for a shared id. Instead both are unioned
into one timeline, and each purchase is attributed from running aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.clock import MICROS_PER_DAY
from pathcredit.operators.journeys import TRACEABLE
from pathcredit.operators.skew import join_lookup
from pathcredit.operators.tally import FIRST_TOUCH, LAST_TOUCH
from pathcredit.operators.timeline import Timeline, last_before, next_after, sum_before
from pathcredit.sources.scratch import materialize

LINEAR = "linear"


def join_latest_touch(
    events: DataFrame,
    touches: DataFrame,
    tie_break_cols: Sequence[str],
    lookback_days: int,
) -> DataFrame:
    """As-of join each event to the same user's latest touch within the lookback window.

    Adds a ``touch`` struct with ``time`` and ``tie_break_cols``, which is null if no touch matches.
    Timestamp ties are resolved by the highest ``tie_break_cols`` values. Events with a null uid
    or time never match.
    """
    touch_struct = f"struct(time, {', '.join(tie_break_cols)})"
    candidates = touches.where(TRACEABLE).selectExpr(
        "uid", "time", *tie_break_cols, "false AS is_event"
    )
    flagged_events = events.selectExpr("*", "true AS is_event")
    combined = flagged_events.unionByName(candidates, allowMissingColumns=True)
    extra_cols = [column for column in events.columns if column not in ("uid", "time")]
    timeline = Timeline(
        combined, order=["time", "is_event", *tie_break_cols], extra=extra_cols
    )
    within_lookback = f"unix_micros(time) - unix_micros(touch.time) <= {lookback_days * MICROS_PER_DAY}"
    return (
        timeline.scan(touch=last_before(f"IF(is_event, NULL, {touch_struct})"))
        .where("is_event")
        .selectExpr(*events.columns, f"IF({within_lookback}, touch, NULL) AS touch")
    )


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Return distinct purchases with ``time`` and ``revenue``, defaulting null revenue to 0."""
    return purchases.selectExpr(
        "purchase_id",
        "uid",
        "purchased_at AS time",
        "coalesce(revenue_in_dollars, 0) AS revenue",
    ).distinct()


def revenue_attribution(
    touches: DataFrame, purchases: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Attribute purchases and revenue to channels with the first-touch, last-touch and linear models.

    A purchase with no touch in its lookback window is attributed to the null channel.
    """
    unique_purchases = materialize(deduplicate_purchases(purchases))
    exposure = _exposure_per_channel(
        touches, unique_purchases, lookback_days
    ).unionByName(
        unique_purchases.selectExpr("purchase_id", "revenue", "0 AS touches"),
        allowMissingColumns=True,
    )
    purchase_window = Window.partitionBy("purchase_id")
    with_purchase_stats = exposure.withColumns(
        {
            "total": F.sum("touches").over(purchase_window),
            "opener": F.min("first").over(purchase_window)["channel"],
            "closer": F.max("last").over(purchase_window)["channel"],
        }
    )
    credits_expr = f"""stack(3, '{FIRST_TOUCH}', double(channel <=> opener),
                           '{LAST_TOUCH}', double(channel <=> closer),
                           '{LINEAR}', IF(total = 0, 1d, touches / total))"""
    return (
        with_purchase_stats.selectExpr(
            "channel", "revenue", f"{credits_expr} AS (attribution_model, credit)"
        )
        .where("credit > 0")
        .groupBy("attribution_model", "channel")
        .agg(
            F.expr("sum(credit) AS purchases_attributed"),
            F.expr("sum(credit * revenue) AS revenue_in_dollars"),
        )
    )


def campaign_revenue_return(
    touches: DataFrame, purchases: DataFrame, spend: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute revenue per dollar spent for each campaign and channel, using last-touch attribution."""
    attributed = join_latest_touch(
        deduplicate_purchases(purchases).drop("purchase_id"),
        touches.where("channel IS NOT NULL"),
        ["conversion", "channel", "campaign_id"],
        lookback_days,
    ).select("touch.campaign_id", "touch.channel", "revenue")
    return (
        attributed.unionByName(spend.drop("pct_spend"), allowMissingColumns=True)
        .groupBy("campaign_id", "channel")
        .agg(
            F.expr("count(revenue) AS purchases"),
            F.expr("round(coalesce(sum(revenue), 0), 2) AS revenue_in_dollars"),
            F.expr("round(coalesce(sum(dollar_spend), 0), 2) AS dollar_spend"),
        )
        .selectExpr(
            "*",
            "IF(dollar_spend > 0, revenue_in_dollars / dollar_spend, NULL) AS revenue_per_dollar",
        )
    )


def _exposure_per_channel(
    touches: DataFrame, purchases: DataFrame, lookback_days: int
) -> DataFrame:
    """Return each channel's touch count and first and last touch in each purchase's lookback window.

    Each buyer has one timeline per channel, with marker rows at the start and end of each window.
    The touch count is the difference between the running counts at the two markers.
    """
    traceable_purchases = purchases.where(TRACEABLE)
    channel_touches = touches.where(f"{TRACEABLE} AND channel IS NOT NULL")
    channel_touches = channel_touches.selectExpr(
        "uid", "channel", "time", "conversion", "0 AS side"
    )
    buyers = traceable_purchases.select("uid").distinct()
    channel_touches = materialize(
        join_lookup(channel_touches, buyers, ["uid"], "left_semi", nulls_match=False)
    )

    channels = channel_touches.groupBy("uid").agg(
        F.expr("collect_set(channel) AS channels")
    )
    window_start = (
        f"timestamp_micros(unix_micros(time) - {lookback_days * MICROS_PER_DAY})"
    )
    window_markers = (
        materialize(
            join_lookup(
                traceable_purchases, channels, ["uid"], "inner", nulls_match=False
            )
        )
        .selectExpr("*", "explode(channels) AS channel")
        .selectExpr(
            "* EXCEPT (time, channels)",
            f"stack(2, {window_start}, -1, time, 1) AS (time, side)",
        )
    )
    combined = channel_touches.selectExpr(
        "*", "struct(time, conversion) AS touch"
    ).unionByName(window_markers, allowMissingColumns=True)
    timeline = Timeline(
        combined,
        keys=["uid", "channel"],
        order=["time", "side", "conversion"],
        extra=["touch", "purchase_id", "revenue"],
    )
    scanned = timeline.scan(
        passed=sum_before("int(side = 0)"),
        before=last_before("touch"),
        after=next_after("touch"),
    )
    return (
        scanned.where("side != 0")
        .repartition("purchase_id")
        .groupBy("purchase_id", "revenue", "channel")
        .agg(
            F.expr("sum(side * passed) AS touches"),
            F.expr("max(IF(side < 0, struct(after AS touch, channel), NULL)) AS first"),
            F.expr("max(IF(side > 0, struct(before AS touch, channel), NULL)) AS last"),
        )
        .where("touches > 0")
    )
