"""Assign vectors to overlapping clusters of bounded size using hierarchical k-means.

Each level splits every cell using centroids fitted on a bounded sample of that cell. A vector is
kept only in its nearest few cells, so its replication factor does not grow with the tree depth.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcredit.llm.flat_graph import fit_centroids
from pathcredit.llm.spread import with_key_aggregates
from pathcredit.llm.storage import Materializer

# Prevents rounding error from including a vector that lies just outside a ball.
_MARGIN = 1e-9


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into a float64 matrix."""
    points = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def assign_overlapping_shards(
    vectors: DataFrame,
    overlap: int,
    shard_rows: int,
    fanout: int,
    sample_rows: int,
    separation: float,
    materializer: Materializer,
) -> DataFrame:
    """Assign each row (``id``, ``vector``) to its ``overlap`` nearest cells.

    Each output row has its ``cell`` and all ``cells`` of its id, but no vector. The target cell
    size is half of ``shard_rows``. A cell that exceeds ``shard_rows`` is hash-partitioned into
    ``blocks``, and each ``block`` is a shard. Vectors of different dimensions never share a cell.
    Centroids are fitted on about ``sample_rows`` rows per cell.
    """
    target_cells = max(2 * overlap * vectors.count() / shard_rows, 1)
    depth = max(math.ceil(math.log(target_cells, fanout)), 1)
    n_children = math.ceil(target_cells ** (1 / depth))

    def fit(sample: pa.Table) -> np.ndarray:
        return fit_centroids(
            normalize_vectors(sample["vector"]).astype(np.float32),
            n_children,
            separation,
        )

    def assign(rows: pa.Table, centroids: np.ndarray) -> pa.Table:
        points = normalize_vectors(rows["vector"])
        similarities = points @ centroids.reshape(-1, points.shape[1]).T
        nearest = np.argsort(-similarities, axis=1)[:, :overlap]
        row = np.repeat(np.arange(len(rows)), nearest.shape[1])
        child = nearest.ravel()
        replicas = rows.select(["id", "cell"]).take(row)
        return replicas.append_column("child", [child]).append_column(
            "fit", [similarities[row, child]]
        )

    assignments = vectors.select("id", F.expr("bigint(size(vector)) AS cell"))
    similarity_window = Window.partitionBy("id").orderBy(F.desc("fit"), "cell")
    for _ in range(depth):
        blocks = _assign_hash_blocks(assignments.drop("cells"), sample_rows).join(
            vectors, "id"
        )
        assignments = materializer(
            _fit_and_apply(
                blocks, fit, assign, "id bigint, cell bigint, child bigint, fit double"
            )
            .withColumn("cell", F.xxhash64("cell", "child"))
            .withColumn("rank", F.row_number().over(similarity_window))
            .where(F.col("rank") <= overlap)
            .withColumn("cells", F.collect_list("cell").over(Window.partitionBy("id")))
            .drop("child", "fit", "rank")
        )
    return _assign_hash_blocks(assignments, shard_rows)


def find_dense_balls(
    shards: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Assign a ``ball`` to each ``id`` in the densest near-duplicate cluster of an oversized cell.

    A ball's members lie within half the threshold angle of its centroid, so by the triangle
    inequality every pair meets the similarity threshold. A vector that falls in the balls of
    several cells is assigned to that of the largest cell.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN

    def fit_ball(sample: pa.Table) -> np.ndarray:
        points = normalize_vectors(sample["vector"])
        adjacency = points @ points.T >= threshold
        return points[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)

    def filter_members(rows: pa.Table, centroid: np.ndarray) -> pa.Table:
        in_ball = normalize_vectors(
            rows["vector"]
        ) @ centroid > min_cosine * np.linalg.norm(centroid)
        return rows.select(["id", "cell", "blocks"]).filter(in_ball)

    oversized = shards.where("blocks > 1").drop("cells").join(vectors, "id")
    members = _fit_and_apply(
        oversized, fit_ball, filter_members, "id bigint, cell bigint, blocks bigint"
    )
    return members.groupBy("id").agg(
        F.max(F.struct("blocks", "cell"))["cell"].alias("ball")
    )


def _fit_and_apply(
    blocks: DataFrame,
    fit: Callable[[pa.Table], np.ndarray],
    apply: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Fit parameters on each cell's first block (a uniform sample) and apply them to all its blocks.

    ``apply`` receives the parameters flattened, or one zero vector if the first block is empty.
    """
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def fit_cell(sample: pa.Table) -> pa.Table:
        params = fit(sample.sort_by("id")).astype(np.float32).tobytes()
        return sample.select(["cell", "blocks"])[:1].append_column(
            "numbers", [[params]]
        )

    def apply_block(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not len(rows):
            return empty_result
        params = (
            model["numbers"][0].as_py()
            if len(model)
            else bytes(4 * len(rows["vector"][0]))
        )
        return apply(rows, np.frombuffer(params, np.float32).astype(np.float64))

    models = (
        blocks.where("block = 0")
        .groupBy("cell")
        .applyInArrow(fit_cell, "cell bigint, blocks bigint, numbers binary")
        .selectExpr("cell", "explode(sequence(0L, blocks - 1)) AS block", "numbers")
    )
    cogrouped = blocks.groupBy("cell", "block").cogroup(models.groupBy("cell", "block"))
    return cogrouped.applyInArrow(apply_block, schema)


def _assign_hash_blocks(assignments: DataFrame, block_rows: int) -> DataFrame:
    with_counts = with_key_aggregates(
        assignments, "cell", "id", F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return with_counts.withColumn(
        "block", F.pmod(F.xxhash64("id", "cell"), F.col("blocks"))
    )
