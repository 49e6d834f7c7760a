"""Campaign audience overlap and sales lift against matched control groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.operators.journeys import AD
from pathcredit.operators.segments import SEGMENT_COLUMNS, get_latest_profiles
from pathcredit.operators.skew import join_lookup
from pathcredit.sources.scratch import materialize

# Each user's campaign pairs are generated in blocks of about this many left-side campaigns.
CAMPAIGNS_PER_BLOCK = 256


def campaign_sales_lift(
    touches: DataFrame, visitors: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compare each campaign's buyer count with the count expected without ad exposure.

    An exposed user's expected purchase rate is that of users with the same market and device who
    saw no ads. Users with no profile, or with no control group in their segment, are counted in
    ``users`` but not in ``matched_users``.
    """
    exposures = materialize(touches.where(AD).select("campaign_id", "uid").distinct())
    buyers = purchases.where("revenue_in_dollars > 0 AND NOT isnan(revenue_in_dollars)")
    users = materialize(
        get_latest_profiles(visitors)
        .join(buyers.selectExpr("uid", "1L AS bought").distinct(), "uid", "left")
        .join(exposures.selectExpr("uid", "true AS exposed").distinct(), "uid", "left")
        .fillna({"bought": 0, "exposed": False})
    )
    controls = (
        users.where("NOT exposed")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.avg("bought").alias("rate"))
    )
    matched_users = join_lookup(
        users.where("exposed"), controls, SEGMENT_COLUMNS, "inner"
    )
    return (
        join_lookup(exposures, matched_users, ["uid"], "left", nulls_match=False)
        .groupBy("campaign_id")
        .agg(
            F.expr("count(uid) AS users"),
            F.expr("count(rate) AS matched_users"),
            F.expr("coalesce(sum(bought), 0) AS buyers"),
            F.expr("coalesce(sum(rate), 0) AS expected_buyers"),
        )
        .selectExpr(
            "*",
            "buyers - expected_buyers AS incremental_buyers",
            "try_divide(buyers, expected_buyers) AS lift",
        )
    )


def campaign_audience_overlap(touches: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return the campaign pairs whose audiences share at least ``min_shared`` users.

    A shared id reached by every campaign would generate all possible pairs. To avoid this, a prefix
    filter defers each campaign's ``min_shared - 1`` most widely reached users: a qualifying pair
    must still match on another user. Deferred users are then looked up for candidate pairs only.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    members = materialize(
        touches.where(AD).select("campaign_id", "uid").dropna().distinct()
    )
    reach = members.groupBy("uid").agg(F.count("*").alias("reach"))
    member_reach = materialize(
        join_lookup(members, reach, ["uid"], "inner", nulls_match=False)
    )

    reach_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("reach"), F.desc("uid")
    )
    ranked = member_reach.withColumn("place", F.row_number().over(reach_window))
    campaigns = materialize(
        ranked.where(f"place <= {min_shared}")
        .groupBy("campaign_id")
        .agg(
            F.expr("min(struct(reach, uid)) AS last_paired"),
            F.expr(f"collect_list(IF(place < {min_shared}, uid, NULL)) AS held"),
        )
        .join(
            members.groupBy("campaign_id").agg(F.count("*").alias("users")),
            "campaign_id",
        )
        .where(f"users >= {min_shared}")
    )
    prefixes = join_lookup(
        member_reach, campaigns, ["campaign_id"], "inner", nulls_match=False
    )
    prefixes = prefixes.where("struct(reach, uid) <= last_paired").select(
        *member_reach.columns
    )
    pairs = _count_campaign_pairs(materialize(prefixes))
    for side in "ab":
        details = campaigns.selectExpr(
            f"campaign_id AS campaign_{side}", f"struct(*) AS {side}"
        )
        pairs = join_lookup(
            materialize(pairs), details, [f"campaign_{side}"], "inner", False
        )
    return (
        _add_deferred_users(materialize(pairs), members)
        .where(f"shared_users >= {min_shared}")
        .selectExpr(
            "*", *(f"shared_users / users_{side} AS share_of_{side}" for side in "ab")
        )
    )


def _count_campaign_pairs(members: DataFrame) -> DataFrame:
    num_blocks = f"ceil(reach / {CAMPAIGNS_PER_BLOCK})"
    block_id = f"pmod(xxhash64(campaign_id), {num_blocks})"
    all_blocks = f"explode(sequence(0L, {num_blocks} - 1))"
    shared_members = members.where("reach > 1")
    left = shared_members.selectExpr(
        "uid", "campaign_id AS campaign_a", f"{block_id} AS block"
    )
    right = shared_members.selectExpr(
        "uid", "campaign_id AS campaign_b", f"{all_blocks} AS block"
    )
    pairs = left.join(right, ["uid", "block"]).where("campaign_a < campaign_b")
    return pairs.groupBy("campaign_a", "campaign_b").agg(F.count("*").alias("met"))


def _add_deferred_users(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add uncounted shared users, all deferred by the campaign with the lower prefix cutoff."""
    a_has_min_cutoff = "a.last_paired <= b.last_paired"
    group_keys = "campaign_a", "campaign_b", "a.users AS users_a", "b.users AS users_b"
    deferred = pairs.selectExpr(
        *group_keys,
        "met",
        f"IF({a_has_min_cutoff}, campaign_b, campaign_a) AS campaign_id",
        f"explode_outer(IF({a_has_min_cutoff}, a.held, b.held)) AS uid",
    )
    membership = members.withColumn("found", F.lit(True))
    joined = join_lookup(
        deferred, membership, ["campaign_id", "uid"], "left", nulls_match=False
    )
    shared_count = F.expr("max(met) + count(found) AS shared_users")
    return joined.groupBy(*deferred.columns[: len(group_keys)]).agg(shared_count)
