"""K-means clustering of users into audiences with a similar channel mix.

Lloyd's algorithm is initialized by grouping users by their top channel instead of from random
centroids, so the result is deterministic and never worse than that baseline grouping.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.models.examples import Batch, Examples, feature
from pathcredit.operators.journeys import JOURNEY_LENGTH, summarize_journey_channels

MAX_ITERATIONS = 200
CONVERGENCE_THRESHOLD = 0.99

Assignment = Callable[[Batch], np.ndarray]


def journey_clusters(touches: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return the cluster and squared centroid distance for each user with at least one channel."""
    share_sql = feature("used.channel", "used.touches / length")
    examples = Examples(
        summarize_journey_channels(touches)
        .where("size(channels) > 0")
        .selectExpr("*", f"{JOURNEY_LENGTH} AS length")
        .selectExpr(
            "uid",
            "int(converted) AS converted",
            f"transform(channels, used -> {share_sql}) AS features",
        )
    )
    assign, centroids = (
        _fit_kmeans(examples, num_clusters) if examples.names else (None, None)
    )

    def predict(batch: Batch) -> dict[str, np.ndarray]:
        labels = assign(batch).astype(np.int32)
        return {
            "cluster": labels,
            "squared_distance": _assigned_centroid_distance(batch, labels, centroids),
        }

    return examples.evaluate(predict, "cluster int, squared_distance double")


def _fit_kmeans(examples: Examples, num_clusters: int) -> tuple[Assignment, np.ndarray]:
    """Run Lloyd's algorithm until nearly every user is assigned to their nearest centroid."""
    assign = _assign_by_top_channel(examples, num_clusters)
    sizes, centroids, _ = _update_centroids(examples, num_clusters, assign, assign)
    for _ in range(MAX_ITERATIONS):
        outlier = _farthest_mix(examples, assign, centroids) if 0 in sizes else None
        candidates = centroids.copy()
        is_active = sizes > 0
        if outlier is not None:
            candidates[sizes.argmin()], is_active[sizes.argmin()] = outlier, True
        assign_nearest = _assign_to_nearest_centroid(candidates, is_active)
        new_sizes, new_centroids, num_unchanged = _update_centroids(
            examples, num_clusters, assign_nearest, assign
        )
        if outlier is None and num_unchanged >= CONVERGENCE_THRESHOLD * sizes.sum():
            return assign, centroids
        assign = assign_nearest
        sizes = new_sizes
        centroids = new_centroids
    raise ArithmeticError("the clusters did not settle")


def _update_centroids(
    examples: Examples, num_clusters: int, assign: Assignment, prev_assign: Assignment
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return cluster sizes, centroids and the number of labels unchanged from ``prev_assign``."""

    def aggregate_batch(batch: Batch) -> tuple:
        labels = assign(batch)
        sums = [
            batch.column_sums(labels == cluster_id)
            for cluster_id in range(num_clusters)
        ]
        return (
            np.bincount(labels, None, num_clusters),
            sums,
            (labels == prev_assign(batch)).sum(),
        )

    sizes, sums, (num_unchanged,) = examples.total(aggregate_batch)
    return (
        sizes,
        sums.reshape(num_clusters, -1) / np.maximum(sizes, 1)[:, None],
        num_unchanged,
    )


def _assign_by_top_channel(examples: Examples, num_clusters: int) -> Assignment:
    """Group users by top channel. The most common get a cluster each; the rest share the last."""

    def get_top_channel(batch: Batch) -> np.ndarray:
        sort_order = np.lexsort((batch.columns, -batch.values, batch.rows))
        return batch.columns[sort_order][
            np.searchsorted(batch.rows, np.arange(batch.size))
        ]

    (user_counts,) = examples.total(
        lambda batch: [np.bincount(get_top_channel(batch), None, batch.width)]
    )
    channel_to_cluster = np.minimum(
        np.argsort(np.argsort(-user_counts, kind="stable")), num_clusters - 1
    )
    return lambda batch: channel_to_cluster[get_top_channel(batch)]


def _assign_to_nearest_centroid(
    centroids: np.ndarray, is_active: np.ndarray
) -> Assignment:
    return lambda batch: np.where(
        is_active, _centroid_distances(batch, centroids), np.inf
    ).argmin(axis=1)


def _centroid_distances(batch: Batch, centroids: np.ndarray) -> np.ndarray:
    norms = batch.squared_norms()
    distances = [
        norms - 2 * batch.times(centroid) + centroid @ centroid
        for centroid in centroids
    ]
    return np.column_stack(distances)


def _assigned_centroid_distance(
    batch: Batch, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.maximum(
        _centroid_distances(batch, centroids)[np.arange(batch.size), labels], 0
    )


def _farthest_mix(
    examples: Examples, assign: Assignment, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the mix farthest from its centroid to reseed an empty cluster, or None if all match."""

    def compute_distances(batch: Batch) -> dict:
        return {
            "distance": _assigned_centroid_distance(batch, assign(batch), centroids),
            "mix": batch.features,
        }

    schema = "distance double, mix array<struct<name string, value double>>"
    distances = examples.evaluate(compute_distances, schema)
    farthest = distances.orderBy(F.desc("distance"), "mix").first()
    if farthest.distance < 1e-14:
        return None
    shares = dict(farthest.mix)
    return np.array([shares.get(name, 0.0) for name in examples.names])
