"""Data quality checks for touches, budgets and refreshes, and the related cleaning steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join
from pathcredit.functions.ordering import (
    converts,
    first_touch,
    last_touch,
    outcome_rank,
)
from pathcredit.functions.states import RESERVED_STATES, is_one_of
from pathcredit.operators.skew import KeySplit, join_lookup, split_heavy_keys
from pathcredit.sources.scratch import materialize

QUALITY_CHECKS = {
    "no_uid": f"uid IS NULL OR {is_one_of('uid', '')}",
    "no_time": "time IS NULL",
    "no_channel": f"channel IS NULL OR {is_one_of('channel', '')}",
    "reserved_channel": f"contains(channel, '>') OR {is_one_of('channel', *RESERVED_STATES)}",
    "bad_flag": "conversion IS NULL OR conversion NOT IN (0, 1)",
}
SPLIT_TOLERANCE = 0.001


def validate_touches(touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split touches into valid rows and quarantined rows, whose ``faults`` lists the failed checks."""
    is_invalid = " OR ".join(QUALITY_CHECKS.values())
    failed_checks = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in QUALITY_CHECKS.items()
    )
    quarantined = touches.where(is_invalid).selectExpr(
        "*", f"concat_ws(',', {failed_checks}) AS faults"
    )
    return touches.where(f"NOT ({is_invalid})"), quarantined


def clean_touches(touches: DataFrame, max_touches: int = 100) -> KeySplit:
    """Drop exact duplicates, rows without a uid, and bots (uids with over ``max_touches`` distinct rows).

    A heavy uid whose rows span too many hash buckets must have too many distinct rows, so it is
    dropped without shuffling those rows. Other heavy uids shrink after deduplication. No skewed
    keys remain, so the result can be passed to a timeline without being sampled again.
    """
    split = split_heavy_keys(touches.where("uid != ''"), ["uid"])
    candidates = split.light
    if split.heavy is not None:
        hash_buckets = split.heavy.selectExpr(
            "uid", f"pmod(xxhash64(*), {16 * max_touches})"
        ).distinct()
        bot_uids = (
            hash_buckets.groupBy("uid")
            .count()
            .where(f"count > {max_touches}")
            .select("uid")
        )
        candidates = candidates.unionByName(
            split.join(bot_uids, "left_anti").heavy.distinct()
        )
    cleaned = (
        candidates.repartition("uid")
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY uid) AS _rows")
        .where(f"_rows <= {max_touches}")
        .drop("_rows")
    )
    return KeySplit(["uid"], cleaned)


def campaign_budget_audit(touches: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Count each campaign's invalid budget rows, and touches served early or on unfunded channels."""

    def is_valid_amount(amount: str) -> str:
        return f"coalesce({amount} >= 0 AND {amount} < double('infinity'), false)"

    fractions = "map_values(channel_spend)"
    split_error = (
        f"round(abs(aggregate({fractions}, 0d, (sum, part) -> sum + part) - 1), 12)"
    )
    is_valid_budget = (
        f"{is_valid_amount('total_spend_in_dollars')} AND channel_spend IS NOT NULL AND "
        f"forall({fractions}, part -> {is_valid_amount('part')}) AND {split_error} <= {SPLIT_TOLERANCE}"
    )
    budgets = ad_spend.groupBy("campaign_id").agg(
        F.expr("count(*) AS budget_rows"),
        F.expr(f"count_if(NOT ({is_valid_budget})) AS bad_budget_rows"),
        F.expr("min(campaign_start_date) AS starts"),
    )
    served_touches = join_lookup(
        touches.select("campaign_id", "channel", "time"),
        budgets.select("campaign_id", "starts"),
        ["campaign_id"],
        "left",
    ).selectExpr("campaign_id", "channel", "false AS funds", "time < starts AS early")
    funded_channels = (
        ad_spend.selectExpr("campaign_id", "explode(channel_spend) AS (channel, part)")
        .where(f"part > 0 AND {is_valid_amount('part')}")
        .selectExpr("campaign_id", "channel", "true AS funds", "false AS early")
    )
    delivery_stats = (
        served_touches.unionByName(funded_channels)
        .groupBy("campaign_id", "channel")
        .agg(
            F.expr("bool_or(funds) AS funded"),
            F.expr("count_if(NOT funds) AS served"),
            F.expr("count_if(early) AS early"),
        )
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(served) AS touches"),
            F.expr("sum(early) AS early_touches"),
            F.expr("sum(IF(funded OR channel IS NULL, 0, served)) AS unfunded_touches"),
            F.expr("count_if(served = 0) AS idle_channels"),
        )
    )
    return null_safe_join(
        budgets.drop("starts"), delivery_stats, ["campaign_id"], "full"
    ).fillna(0)


def conversion_reconciliation(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count journeys, conversion events and purchases, grouped by each user's reconciliation status."""
    touch_events = touches.selectExpr(
        "uid", "time", "conversion", "false AS guest", "false AS bought"
    )
    purchase_events = (
        purchases.select("purchase_id", "uid")
        .distinct()
        .selectExpr("uid", "uid IS NULL AS guest", "true AS bought")
    )
    users = (
        touch_events.unionByName(purchase_events, allowMissingColumns=True)
        .groupBy("uid", "guest")
        .agg(
            converts(outcome_rank()).alias("converted"),
            F.expr("bool_or(NOT bought) AS has_journey"),
            F.expr("count_if(conversion = 1) AS events"),
            F.expr("count_if(bought) AS purchases"),
        )
    )
    status_sql = """CASE WHEN NOT has_journey THEN 'no_journey'
                     WHEN events = 0 THEN 'never_converted'
                     WHEN NOT converted THEN 'overwritten'
                     WHEN events = 1 THEN 'converted_once'
                     ELSE 'converted_repeatedly' END AS status"""
    return users.groupBy(F.expr(status_sql)).agg(
        F.expr("count_if(has_journey) AS journeys"),
        F.expr("sum(events) AS conversion_events"),
        F.expr("sum(purchases) AS purchases"),
    )


def journey_changes(touches: DataFrame, new_touches: DataFrame) -> DataFrame:
    """Report how ``new_touches`` change the journey of each affected user."""
    existing_touches = join_lookup(
        touches, new_touches.select("uid").distinct(), ["uid"], "left_semi"
    )
    previous_journeys = materialize(
        existing_touches.groupBy("uid").agg(
            F.expr("max(time) AS seen_until"),
            F.struct(
                first_touch().alias("first"),
                last_touch().alias("last"),
                outcome_rank().alias("outcome"),
            ).alias("old"),
        )
    )
    users = (
        join_lookup(new_touches, previous_journeys, ["uid"], "left")
        .groupBy("uid")
        .agg(
            F.expr("any_value(old) AS old"),
            first_touch().alias("first"),
            last_touch().alias("last"),
            outcome_rank().alias("outcome"),
            F.expr("count(*) AS new_touches"),
            F.expr("count_if(time < seen_until) AS late_touches"),
        )
        .withColumns(
            {
                "converted": converts(F.col("old.outcome")),
                "converts": converts(F.greatest("old.outcome", "outcome")),
            }
        )
    )
    return users.selectExpr(
        "uid",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN converted = converts THEN 'extended'
                WHEN converts THEN 'gained' ELSE 'lost' END AS change""",
        "new_touches",
        "late_touches",
        "old.first.channel AS first_before",
        "old.last.channel AS last_before",
        "least(old.first, first).channel AS first_after",
        "greatest(old.last, last).channel AS last_after",
    )
