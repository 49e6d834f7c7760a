"""Normalize channel names so that spelling variants do not split attribution and spend.

Spellings refer to the same channel if they are equal after Unicode NFKC normalization, full case
folding and whitespace trimming. The most frequent one is canonical, so no channel list is needed.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.states import WHITESPACE_PATTERN
from pathcredit.operators.skew import join_lookup
from pathcredit.sources.scratch import materialize


def count_channel_usage(touches: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Count the ``touches`` and ``budget_entries`` for each raw ``channel`` value."""
    touch_channels = touches.selectExpr("channel", "true AS logged")
    budget_channels = ad_spend.selectExpr("explode(map_keys(channel_spend))", "false")
    counts = "count_if(logged) AS touches", "count_if(NOT logged) AS budget_entries"
    return (
        touch_channels.union(budget_channels)
        .dropna()
        .groupBy("channel")
        .agg(*map(F.expr, counts))
    )


def spellings(touches: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Return each spelling's usage and canonical channel, breaking ties by code point order."""
    usage_window = Window.partitionBy("meaning").orderBy(F.desc("touches"), "spelling")
    return (
        count_channel_usage(touches, ad_spend)
        .withColumnRenamed("channel", "spelling")
        .withColumn("meaning", _normalize_channel_name("spelling"))
        .withColumn("channel", F.first("spelling").over(usage_window))
        .select("spelling", "channel", "touches", "budget_entries")
    )


def normalize_touch_channels(touches: DataFrame, mapping: DataFrame) -> DataFrame:
    """Set ``channel`` to its canonical name from ``mapping``, keeping all rows and columns."""
    variants = mapping.where("spelling != channel").selectExpr(
        "spelling channel", "channel _name"
    )
    joined = join_lookup(touches, variants, ["channel"], "left")
    return joined.withColumn("channel", F.coalesce("_name", "channel")).select(
        touches.columns
    )


def normalize_budget_channels(ad_spend: DataFrame, mapping: DataFrame) -> DataFrame:
    """Normalize the channel names in each budget row, summing entries that map to the same name.

    A sum is null only if all its fractions are null. Null and empty maps are left unchanged.
    """
    rows = materialize(ad_spend.withColumn("_row", F.monotonically_increasing_id()))
    entries = rows.selectExpr(
        "_row", "posexplode(channel_spend) AS (place, channel, fraction)"
    )
    ordered = "sort_array(collect_list(struct(place, channel, fraction)))"
    maps = (
        normalize_touch_channels(entries, mapping)
        .groupBy("_row", "channel")
        .agg(F.min("place").alias("place"), F.sum("fraction").alias("fraction"))
        .groupBy("_row")
        .agg(
            F.expr(
                f"map_from_arrays({ordered}.channel, {ordered}.fraction) AS _unified"
            )
        )
    )
    joined = rows.join(maps, "_row", "left")
    channel_spend = F.coalesce("_unified", "channel_spend")
    return joined.withColumn("channel_spend", channel_spend).select(ad_spend.columns)


def _normalize_channel_name(column: str) -> Column:
    """Normalize each distinct spelling once in a UDF, as Spark lacks NFKC and full case folding."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.regexp_replace(
        normalize(column),
        rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )
