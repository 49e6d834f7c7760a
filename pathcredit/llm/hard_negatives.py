"""Mine hard negatives for contrastive training: rows that score just under an anchor's positives.

Every anchor is scored exactly against every row, in tiles of bounded size. The first pass finds
each anchor's positives. The second emits only candidate negatives, a bounded number per anchor and
tile. Pairs are encoded as byte-sortable keys (anchor, descending score, id) and ordered by a single
secondary-sort shuffle. An iterator then scans each anchor's pairs: each positive opens a score
window, and negatives are assigned to the open windows. An anchor's rows are never fully buffered.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pathcredit.llm.storage import workspace
from pathcredit.sources.scratch import materialize

_TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)
_PAIR_SCHEMA = "anchor bigint, score bigint, id bigint"
_KEY_FORMAT = ">QQQ"
_INT64_INFO = np.iinfo(np.int64)
_ANCHOR_BATCH_SIZE = 128


class Pair(NamedTuple):
    """A scored anchor-row pair, with a flag for whether the row is a positive for that anchor."""

    anchor: int
    score: int
    id: int
    positive: bool

    def packed(self) -> tuple[bytes, bool]:
        """Encode as (key, positive flag). Keys sort by anchor, descending score, then id."""
        fields = (
            self.anchor - _INT64_INFO.min,
            _INT64_INFO.max - self.score,
            self.id - _INT64_INFO.min,
        )
        return struct.pack(_KEY_FORMAT, *fields), self.positive

    @classmethod
    def unpacked(cls, record: tuple[bytes, bool]) -> "Pair":
        """Decode a record produced by :meth:`packed`."""
        anchor, inverted_score, row_id = struct.unpack(_KEY_FORMAT, record[0])
        return cls(
            anchor + _INT64_INFO.min,
            _INT64_INFO.max - inverted_score,
            row_id + _INT64_INFO.min,
            record[1],
        )


@dataclass(frozen=True)
class MiningConfig:
    """Hard-negative mining settings. The two tile sizes do not affect the results.

    Vectors are quantized by multiplying by ``scale`` and rounding down, and a score is the inner
    product of two quantized vectors. An anchor's positives are the top ``positives`` other rows
    with the same label. Each positive gets the top ``negatives`` rows with a different label that
    score between ``min_percent`` and 100 percent of the positive's score.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256
    tile_rows: int = 8192
    tile_anchors: int = 4096

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.tile_rows,
                self.tile_anchors,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be positive")

    def lowest(self, positive_score: int) -> int:
        """Return the minimum score a negative needs for the given positive score."""
        return -(-self.min_percent * positive_score // 100)

    def best_positives(self, tile: pa.Table) -> pa.Table:
        """Return each anchor's top-scoring rows with the same label within a tile."""
        pair_arrays = []
        for anchor, ids, scores, same_label in self._scores(tile):
            selected = _top_k_by_score(
                np.flatnonzero(same_label & (ids != anchor["id"])),
                scores,
                self.positives,
            )
            pair_arrays.append(
                [np.full(len(selected), anchor["id"]), scores[selected], ids[selected]]
            )
        return _to_pair_table(pair_arrays)

    def best_negatives(self, tile: pa.Table) -> pa.Table:
        """Return each anchor's top negatives within a tile, for each positive's score window."""
        pair_arrays = []
        for anchor, ids, scores, same_label in self._scores(tile):
            upper_bounds = set(anchor["positive_scores"])
            candidates = np.flatnonzero(
                (scores >= min(map(self.lowest, upper_bounds))) & ~same_label
            )
            masks = (
                (self.lowest(upper) <= scores[candidates])
                & (scores[candidates] <= upper)
                for upper in upper_bounds
            )
            top_per_window = [
                _top_k_by_score(candidates[mask], scores, self.negatives)
                for mask in masks
            ]
            selected = np.unique(np.concatenate(top_per_window))
            pair_arrays.append(
                [np.full(len(selected), anchor["id"]), scores[selected], ids[selected]]
            )
        return _to_pair_table(pair_arrays)

    def triplets(self, pairs: Iterable[Pair]) -> Iterator[tuple[int, ...]]:
        """Yield triplets from sorted pairs by assigning negatives to the open score windows."""
        for anchor, anchor_pairs in groupby(pairs, attrgetter("anchor")):
            negative_counts: dict[Pair, int] = {}
            for score, tied_pairs in groupby(anchor_pairs, attrgetter("score")):
                # A positive may sort after negatives with the same score, so buffer the first few.
                buffered_ids = []
                for pair in tied_pairs:
                    if pair.positive:
                        negative_counts[pair] = 0
                    elif len(buffered_ids) < self.negatives:
                        buffered_ids.append(pair.id)
                for positive, count in list(negative_counts.items()):
                    if count >= self.negatives or score < self.lowest(positive.score):
                        del negative_counts[positive]
                        continue
                    for rank, negative_id in enumerate(
                        buffered_ids[: self.negatives - count], count + 1
                    ):
                        yield anchor, positive.id, rank, negative_id, positive.score, score
                    negative_counts[positive] += len(buffered_ids)

    def _scores(
        self, tile: pa.Table
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (anchor, ascending row ids, scores, same-label mask) for each anchor in a tile."""
        anchors = tile.filter(tile["asks"])
        rows = tile.filter(pc.invert(tile["asks"])).sort_by("id")
        if not len(rows) or not len(anchors):
            return
        ids = rows["id"].to_numpy()
        labels = rows["label"].combine_chunks().dictionary_encode()
        anchor_labels = (
            pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        queries = self._quantized(anchors)
        points = self._quantized(rows)
        labels = labels.indices.to_numpy()
        anchor_records = anchors.drop_columns("vector").to_pylist()
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            batch = slice(start, start + _ANCHOR_BATCH_SIZE)
            products = _inner_products(queries[batch], points)
            for anchor, scores, label in zip(
                anchor_records[batch], products, anchor_labels[batch]
            ):
                yield anchor, ids, scores, labels == label

    def _quantized(self, rows: pa.Table) -> np.ndarray:
        components = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
        limit = np.finfo(np.float64).max / 2 / self.scale
        return np.floor(components.clip(-limit, limit) * self.scale).reshape(
            len(rows), -1
        )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from (``vec_id``, ``embedding``, ``label``) for rows matching ``is_anchor``.

    Each triplet has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
    ``negative_id`` and both scores. Ranking is by descending score, with ties broken by the
    smaller id. A positive that scores below zero has no negatives. Scores are exact, and clamped
    to the int64 range.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Only
    vectors of the same length are compared. Rows are deduplicated by id, keeping the smallest
    hash. Other columns are used only by ``is_anchor``, and empty input returns no rows.
    """
    spark = embeddings.sparkSession
    with workspace(spark, "hard-negatives") as store:
        valid_df = store(_select_valid_embeddings(embeddings, is_anchor))
        n_rows, n_anchors = valid_df.agg(F.count("*"), F.count_if("asks")).first()
        grid_shape = math.ceil(n_anchors / config.tile_anchors), math.ceil(
            n_rows / config.tile_rows
        )
        anchors = valid_df.where("asks")

        rank_window = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        positives = store(
            _group_into_tiles(anchors, valid_df, *grid_shape)
            .applyInArrow(lambda tile: config.best_positives(tile), _PAIR_SCHEMA)
            .withColumn("place", F.row_number().over(rank_window))
            .where(F.col("place") <= config.positives)
            .drop("place")
        )
        positive_scores = positives.groupBy(F.col("anchor").alias("id")).agg(
            F.collect_list("score").alias("positive_scores")
        )
        negatives = _group_into_tiles(
            anchors.join(positive_scores, "id"), valid_df, *grid_shape
        ).applyInArrow(lambda tile: config.best_negatives(tile), _PAIR_SCHEMA)

        pairs = positives.select("*", F.lit(True)).union(
            negatives.select("*", F.lit(False))
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        triplets = (
            pairs.rdd.map(lambda row: Pair(*row).packed())
            .repartitionAndSortWithinPartitions(
                n_partitions, lambda key: zlib.crc32(key[:8])
            )
            .mapPartitions(lambda records: config.triplets(map(Pair.unpacked, records)))
        )
        return materialize(
            spark.createDataFrame(triplets, _TRIPLET_SCHEMA, verifySchema=False)
        )


def _select_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Return one valid row per ``id``, with ``vector``, ``label`` and the anchor flag ``asks``."""
    projected_df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").alias("vector"),
        F.col("label").cast("string").alias("label"),
        is_anchor.eqNullSafe(True).alias("asks"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.xxhash64(*projected_df.columns))
    )
    return (
        projected_df.dropna()
        .where("forall(vector, x -> coalesce(abs(x) < double('inf'), false))")
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )


def _group_into_tiles(
    anchors: DataFrame, rows: DataFrame, n_anchor_blocks: int, n_row_blocks: int
) -> GroupedData:
    """Replicate both sides and group them into one tile per (anchor block, row block) pair."""

    def replicate_blocks(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {max(n_blocks, 1)})) AS {block_col}",
            f"explode(sequence(0, {max(n_other_blocks, 1) - 1})) AS {other_col}",
            "size(vector) AS length",
        )

    queries = replicate_blocks(
        anchors, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks
    )
    candidates = replicate_blocks(
        rows, "row_block", n_row_blocks, "anchor_block", n_anchor_blocks
    )
    combined_df = queries.unionByName(
        candidates.withColumn("asks", F.lit(False)), allowMissingColumns=True
    )
    return combined_df.groupBy("length", "anchor_block", "row_block")


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, using Python ints if a sum could exceed 2 ** 53."""
    limit = math.isqrt(2**53 // max(points.shape[1], 1))
    scores = (queries.clip(-limit, limit) @ points.clip(-limit, limit).T).astype(
        np.int64
    )
    to_integers = np.frompyfunc(int, 1, 1)
    for left, right, products in (queries, points, scores), (points, queries, scores.T):
        if (exceeds_limit := (np.abs(left) > limit).any(axis=1)).any():
            exact = to_integers(left[exceeds_limit]) @ to_integers(right).T
            products[exceeds_limit] = exact.clip(_INT64_INFO.min, _INT64_INFO.max)
    return scores


def _top_k_by_score(indices: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` of the ascending ``indices`` by score. Ties keep their input order."""
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(~scores[indices], kind="stable")[:k]]


def _to_pair_table(pair_arrays: list[list[np.ndarray]]) -> pa.Table:
    columns = np.hstack([np.zeros((3, 0), np.int64), *pair_arrays])
    return pa.table(list(columns), ["anchor", "score", "id"])
