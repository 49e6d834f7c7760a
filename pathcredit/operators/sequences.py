"""Find the top conversion paths and frequent channel subsequences in converting journeys."""

import math

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pathcredit.functions.ordering import converts, outcome_rank
from pathcredit.operators.skew import join_lookup
from pathcredit.operators.timeline import CHUNK, TURN, Timeline
from pathcredit.sources.scratch import materialize

LEGS_PER_MERGE = 32
_STEP = " > "


def top_conversion_paths(touches: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the routes with the most converting journeys, and their conversion rates.

    A heavy journey's route string is built only if it can affect the result: it is short enough to
    match a light journey's, or has the same length as a converting route that could rank on its own.
    """
    journeys, chunks = _collect_channel_sequences(touches)
    counts = _count_routes(_to_routes(journeys))
    if chunks is None:
        return _rank_top_routes(counts, top_n)

    counts = materialize(counts)
    max_light_length = counts.agg(F.max(F.length("route"))).first()[0] or 0
    length_expr = f"aggregate(channels, 0L, (sum, channel) -> sum + length(channel) + {len(_STEP)})"
    chunks = materialize(chunks.selectExpr("*", f"{length_expr} AS length"))
    heavy_journeys = chunks.groupBy("uid").agg(
        F.expr("sum(length) AS length"), F.expr("max(outcome) AS outcome")
    )
    oversized = materialize(
        heavy_journeys.where(f"length > {max_light_length + len(_STEP)}")
    )

    def rank_with_chunks(selected_chunks: DataFrame) -> DataFrame:
        routes = _to_routes(_merge_chunks(selected_chunks.groupBy("uid")))
        return _rank_top_routes(_count_routes(counts.unionByName(routes)), top_n)

    ranking = materialize(
        rank_with_chunks(join_lookup(chunks, oversized, ["uid"], "left_anti"))
    )
    num_candidates = oversized.where(converts(F.col("outcome"))).count()
    if (
        num_candidates == 0
        or ranking.where(f"converting_journeys > {num_candidates}").count() == top_n
    ):
        return ranking
    candidate_lengths = oversized.where(converts(F.col("outcome"))).select("length")
    excluded = oversized.join(candidate_lengths, "length", "left_anti")
    return rank_with_chunks(join_lookup(chunks, excluded, ["uid"], "left_anti"))


def mine_frequent_sequences(
    touches: DataFrame, min_support: float = 0.01, max_length: int = 4
) -> DataFrame:
    """Mine frequent subsequences of two to ``max_length`` channels from converting journeys.

    A pattern must meet ``min_support`` and occur in at least two journeys. Spark's PrefixSpan needs
    each journey as one array, so heavy journeys are first compressed to shorter sequences that
    contain exactly the same patterns.
    """
    journeys, chunks = _collect_channel_sequences(touches)
    if chunks is not None:
        journeys = journeys.unionByName(_compress_chunks(chunks, max_length))
    converting_sequences = materialize(
        journeys.where(converts(F.col("outcome"))).selectExpr(
            "transform(channels, channel -> array(channel)) AS sequence"
        )
    )
    total = max(1, converting_sequences.count())
    min_count = max(2, math.ceil(round(min_support * total, 6)))
    prefix_span = PrefixSpan(
        minSupport=min(1.0, (min_count - 0.5) / total), maxPatternLength=max_length
    )
    return (
        prefix_span.findFrequentSequentialPatterns(converting_sequences)
        .where(f"size(sequence) >= 2 AND freq >= {min_count}")
        .selectExpr(
            "flatten(sequence) AS channels",
            "freq AS converting_journeys",
            f"freq / {total} AS support",
        )
    )


def compress_sequence(channels: list[str], max_length: int) -> list[str]:
    """Keep only touches in the earliest match of some subsequence of up to ``max_length`` channels.

    ``seen_by_depth[d]`` holds the channels seen since the latest touch that ends such a match of
    ``d`` or fewer channels. For a given ``max_length``, the bound on the result's length depends
    only on the number of distinct channels.
    """
    seen_by_depth: list[set[str]] = [set() for _ in range(max_length)]
    compressed = []
    for channel in channels:
        if channel not in seen_by_depth[-1]:
            depth = next(
                d for d, seen in enumerate(seen_by_depth) if channel not in seen
            )
            seen_by_depth[depth].add(channel)
            for deeper_seen in seen_by_depth[depth + 1 :]:
                deeper_seen.clear()
            compressed.append(channel)
    return compressed


def _collect_channel_sequences(
    touches: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Collect ordered ``channels`` and the ``outcome`` rank per light journey and per heavy chunk."""
    sorted_touches = "sort_array(collect_list(struct(time, conversion, channel)))"
    channels = F.expr(f"array_compact({sorted_touches}.channel) AS channels")
    aggs = channels, outcome_rank().alias("outcome")
    timeline = Timeline(touches)
    journeys = timeline.whole.repartition("uid").groupBy("uid").agg(*aggs)
    if timeline.legs is None:
        return journeys, None
    return journeys, timeline.spread_legs().groupBy(TURN, CHUNK, "uid").agg(*aggs).drop(
        TURN
    )


def _merge_chunks(grouped_chunks: GroupedData) -> DataFrame:
    sorted_chunks = f"sort_array(collect_list(struct({CHUNK}, channels)))"
    channels = F.expr(f"flatten({sorted_chunks}.channels) AS channels")
    return grouped_chunks.agg(channels, F.expr("max(outcome) AS outcome"))


def _to_routes(journeys: DataFrame) -> DataFrame:
    return journeys.select(
        F.array_join("channels", _STEP).alias("route"),
        F.expr("1L AS journeys"),
        converts(F.col("outcome")).cast("bigint").alias("converting_journeys"),
    )


def _count_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("route").sum().toDF(*routes.columns)


def _rank_top_routes(counts: DataFrame, top_n: int) -> DataFrame:
    order = (F.desc("converting_journeys"), F.asc("route"))
    return (
        counts.where("converting_journeys > 0")
        .orderBy(*order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
        .selectExpr("*", "converting_journeys / journeys AS conversion_rate")
    )


def _compress_chunks(chunks: DataFrame, max_length: int) -> DataFrame:
    """Compress each chunk, then merge and recompress adjacent chunks until each user has one.

    Only converting journeys reach the Python UDF, with consecutive repeats of a channel already
    truncated to ``max_length``.
    """
    chunks = materialize(chunks)
    outcomes = chunks.groupBy("uid").agg(converts(F.max("outcome")).alias("converted"))
    is_excess_repeat = f"size(array_distinct(slice(channels, i - {max_length - 1}, {max_length + 1}))) = 1"
    truncated = F.expr(
        f"filter(channels, (channel, i) -> i < {max_length} OR NOT ({is_excess_repeat}))"
    )
    chunks = join_lookup(chunks, outcomes.where("converted"), ["uid"], "left_semi")
    chunks = chunks.withColumn("channels", truncated)

    @F.arrow_udf("array<string>")
    def compress_udf(sequences: pa.Array) -> pa.Array:
        sequences = sequences.to_numpy(zero_copy_only=False)
        compressed = [
            compress_sequence(channels.tolist(), max_length) for channels in sequences
        ]
        return pa.array(compressed, pa.list_(pa.string()))

    chunk_index = F.row_number().over(Window.partitionBy("uid").orderBy(CHUNK)) - 1
    chunks = materialize(
        chunks.withColumn("channels", compress_udf("channels")).withColumn(
            CHUNK, chunk_index
        )
    )
    max_chunk_index = chunks.agg(F.max(CHUNK)).first()[0]
    while max_chunk_index:
        merged = _merge_chunks(
            chunks.groupBy("uid", F.expr(f"{CHUNK} div {LEGS_PER_MERGE} AS merged"))
        )
        chunks = merged.withColumn(
            "channels", compress_udf("channels")
        ).withColumnRenamed("merged", CHUNK)
        max_chunk_index //= LEGS_PER_MERGE
    return chunks.drop(CHUNK)
