"""Link near-duplicate embeddings using a robust-pruned flat graph.

Identical vectors are deduplicated first. A graph is built on each of many overlapping cluster
shards, and each vector's adjacency lists are merged across shards. Every vector then runs a range
search over that graph within each of its shards, and the candidates are verified in double
precision. An oversized cell is split into several shards, whose vectors also search each other's
graphs. Tasks return counts and spanning edges rather than all pairs in a group, and a dense ball of
near-duplicates that provably all link is counted without pairwise comparison. Finally, recall is
audited by brute force on a fixed-size sample, and the search is widened if recall is too low. An
exact product of two shards is only a fallback for a disconnected graph or a failed final audit.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    to_list_array,
    counts_to_offsets,
    sliced_udf,
    iter_slices,
)
from pathcredit.llm.components import component_roots
from pathcredit.llm.flat_graph import (
    NO_NODE,
    build_graph,
    is_connected,
    find_medoids,
    to_padded_adjacency,
    pair_cosines,
    range_search,
)
from pathcredit.llm.spread import assign_blocks, salted_join, tiles, with_key_aggregates
from pathcredit.llm.storage import Materializer, workspace
from pathcredit.llm.vector_shards import (
    assign_overlapping_shards,
    find_dense_balls,
    normalize_vectors,
)
from pathcredit.sources.scratch import materialize

# The search also expands points this far below the similarity threshold, to route around gaps.
_SEARCH_SLACK = 0.05
# The audit looks for linked vectors in chunks of this many rows, sorted by sign code.
_SCOUTED_ROWS = 512
_SIGN_BITS = 40


@dataclass(frozen=True)
class GraphSearch:
    """The cosine similarity threshold for linking vectors, and the search's tuning parameters.

    A k-means tree assigns each vector to ``overlap`` shards of at most about ``shard_rows`` rows;
    each tree node fits ``fanout`` children on about ``sample_rows`` vectors.
    ``degree``, ``alpha`` and ``beam`` control graph construction and search. The audit compares at
    most ``audit_rows`` vectors with all rows in one scan. While recall is below ``min_recall``,
    overlap and beam are doubled, for at most ``attempts`` searches. If the last one also falls
    short, it is rerun in ``exhaustive`` mode, which compares all vectors that share a cell.
    """

    threshold: float = 0.9
    overlap: int = 4
    shard_rows: int = 1536
    fanout: int = 512
    sample_rows: int = 8192
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    audit_rows: int = 2048
    min_recall: float = 0.95
    attempts: int = 3
    exhaustive: bool = False

    def build(self, shard: pa.Table) -> pa.Table:
        """Build one shard's graph and return each vector's adjacency list."""
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        points = normalize_vectors(shard["vector"]).astype(np.float32)
        entry_points = find_medoids(points, self.threshold)
        graph = build_graph(points, entry_points, self.degree, self.beam, self.alpha)
        is_edge = graph != NO_NODE
        neighbours = to_list_array(
            counts_to_offsets(is_edge.sum(axis=1)), ids[graph[is_edge]]
        )
        return pa.table({"id": ids, "neighbours": neighbours})

    def search(self, tile: pa.Table) -> pa.Table:
        """Count the verified links between a tile's two blocks and assign each endpoint a ``root``.

        A pair that shares several cells is counted only in the lowest one. A pair that shares a
        ball is skipped.
        """
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        weights = tile["weight"].to_numpy()
        points = normalize_vectors(tile["vector"])
        candidates = self._candidates(tile, points.astype(np.float32))
        np.fill_diagonal(candidates, False)
        ball_ids = (
            tile["ball"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        candidates &= (ball_ids[:, None] != ball_ids) | (ball_ids < 0)

        earlier_cells = _earlier_cell_bitmaps(tile)
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for row in np.flatnonzero(candidates.any(axis=1)):
            neighbours = np.flatnonzero(candidates[row])
            neighbours = neighbours[
                ~(earlier_cells[neighbours] & earlier_cells[row]).any(axis=1)
            ]
            cosines = pair_cosines(
                points, np.full_like(neighbours, row), points, neighbours
            )
            neighbours = neighbours[cosines >= self.threshold]
            link_counts[row] = weights[neighbours].sum()
            roots_to_merge = np.unique(roots[np.append(neighbours, row)])
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    def _candidates(self, tile: pa.Table, points: np.ndarray) -> np.ndarray:
        """Return a symmetric mask of the candidate pairs with one endpoint in each block.

        The lower block always has a graph. The other has none if it holds the members of a ball.
        """
        radius = self.threshold - _SEARCH_SLACK
        in_low, in_high = (
            tile["block"].to_numpy() == tile[side].to_numpy()
            for side in ("low", "high")
        )
        is_diagonal = tile["low"][0] == tile["high"][0]
        candidates = np.zeros((len(points), len(points)), bool)
        for base_mask, query_mask in (
            [(in_low, in_high)]
            if is_diagonal
            else [(in_low, in_high), (in_high, in_low)]
        ):
            graph = _induced_graph(tile.filter(base_mask))
            base_points = points[base_mask]
            if is_connected(graph) and not self.exhaustive:
                entry_sets = [find_medoids(base_points, self.threshold)]
                queries = None if is_diagonal else points[query_mask]
                in_range = range_search(
                    base_points, graph, entry_sets, self.beam, radius, queries
                )
                candidates[np.ix_(query_mask, base_mask)] = in_range
            elif base_mask is in_low:
                candidates[np.ix_(query_mask, base_mask)] = (
                    points[query_mask] @ base_points.T >= radius
                )
                break
        return candidates | candidates.T


def embedding_duplicates(
    embeddings: DataFrame, search: GraphSearch = GraphSearch()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found with cosine similarity at or above the threshold.
    ``component_id`` is the smallest id in the connected component, which is the id that is kept.
    ``audited_vectors`` is the number of audited vectors with a true link to a different vector, and
    ``audited_recall`` is their mean recall, or null if there are none. Dense balls, which are
    counted without a search, are not audited.

    A vector that is null, empty, zero, or contains a null or non-finite value has no links. A row
    with a null id also has no links; it gets a null component and is kept. Only vectors of the
    same dimension can link. Identical vectors always link, so duplicate rows link with each other.
    If an id has several different vectors, only the one with the smallest hash is used.
    Other columns are not read, and empty input returns no rows.
    """
    with workspace(embeddings.sparkSession, "embedding-dedup") as store:
        rows = store(_with_digests(embeddings))
        distinct = store(
            rows.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("weight"),
                F.first("vector").alias("vector"),
            )
        )
        found, recalls = _search_with_recall_audit(distinct, search, store)
        roots = component_roots(
            found.selectExpr("id AS a", "root AS b").distinct(), store
        )
        results = (
            _with_link_counts(distinct, found)
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
            .selectExpr(
                "digest", "links + weight - 1 AS links", "coalesce(root, id) AS root"
            )
        )
        report = salted_join(
            rows.drop("vector"), results, "digest", "spread", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "vec_id <=> coalesce(root, vec_id) AS kept",
        )
        recall = F.lit(float(np.mean(recalls)) if recalls else None).cast("double")
        audit_cols = {"audited_recall": recall, "audited_vectors": F.lit(len(recalls))}
        return materialize(report.withColumns(audit_cols))


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return all rows, with a 128-bit vector ``digest`` for those eligible to link."""
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    is_valid = F.expr(
        "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) "
        "AND exists(vector, x -> x != 0)"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    is_min_digest = F.col("digest") == F.min("digest").over(
        Window.partitionBy("vec_id")
    )
    rows_with_id = (
        rows.where("vec_id IS NOT NULL")
        .withColumn("digest", F.when(is_valid, digest))
        .withColumn("digest", F.when(is_min_digest, F.col("digest")))
    )
    all_rows = rows_with_id.unionByName(
        rows.where("vec_id IS NULL"), allowMissingColumns=True
    )
    return all_rows.withColumn("spread", F.monotonically_increasing_id())


def _search_with_recall_audit(
    distinct: DataFrame, search: GraphSearch, store: Materializer
) -> tuple[DataFrame, list[float]]:
    found, balls = _search_links(distinct, search, store)
    recalls = _audit(distinct, found, balls, search)
    if recalls and (recall := np.mean(recalls)) < search.min_recall:
        if search.attempts > 1:
            wider_search = replace(
                search, overlap=2 * search.overlap, beam=2 * search.beam
            )
            return _search_with_recall_audit(
                distinct, replace(wider_search, attempts=search.attempts - 1), store
            )
        if not search.exhaustive:
            return _search_with_recall_audit(
                distinct, replace(search, exhaustive=True), store
            )
        warnings.warn(
            f"the audited recall is only {recall:.3f}", RuntimeWarning, stacklevel=2
        )
    return found, recalls


def _search_links(
    distinct: DataFrame, search: GraphSearch, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the links found and the dense ball members. Links within a ball need no search."""
    vectors = distinct.select("id", "vector")
    shard_params = search.overlap, search.shard_rows, search.fanout, search.sample_rows
    shards = store(
        assign_overlapping_shards(vectors, *shard_params, search.threshold, store)
    )
    balls = store(find_dense_balls(shards, vectors, search.threshold))
    assignments = store(shards.select("id", "cell", "cells").join(balls, "id", "left"))
    blocks = store(
        assign_blocks(assignments, "cell", "ball", F.lit(1), search.shard_rows)
    )
    graph = (
        blocks.where(F.expr("block < active") & F.lit(not search.exhaustive))
        .select("id", "cell", "block")
        .join(vectors, "id")
        .groupBy("cell", "block")
        .applyInArrow(
            lambda shard: search.build(shard), "id bigint, neighbours array<bigint>"
        )
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
            )
        )
    )
    nodes = distinct.drop("digest").join(graph, "id", "left")
    tile_links = (
        tiles(blocks.join(nodes, "id"))
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: search.search(tile), "id bigint, links bigint, root bigint"
        )
    )
    ball_members = balls.join(distinct.select("id", "weight"), "id")
    ball_aggs = F.sum("weight").alias("crowd"), F.min("id").alias("root")
    with_totals = with_key_aggregates(ball_members, "ball", "id", *ball_aggs)
    return (
        store(
            tile_links.union(
                with_totals.selectExpr("id", "crowd - weight AS links", "root")
            )
        ),
        balls,
    )


def _with_link_counts(distinct: DataFrame, found: DataFrame) -> DataFrame:
    link_counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return distinct.join(link_counts, "id", "left").fillna({"links": 0})


def _audit(
    distinct: DataFrame, found: DataFrame, balls: DataFrame, search: GraphSearch
) -> list[float]:
    """Return the recall of each probe vector that has true links. Probes exclude ball members.

    Half of the probes are sampled uniformly. When links are rare those would have none, so the
    other half is sampled from the vectors that a second, independent sharding finds linked.
    """
    eligible = distinct.select("id", "vector").join(balls, "id", "left_anti")
    uniform_ids, linked_ids = (
        pool.select("id")
        .orderBy(F.xxhash64("id", F.lit(seed)))
        .limit(search.audit_rows // 2)
        for seed, pool in enumerate(
            [eligible, _probe_linked_ids(eligible, search.threshold)]
        )
    )
    probes = distinct.join(
        F.broadcast(uniform_ids.union(linked_ids)), "id", "left_semi"
    )
    sample = _with_link_counts(probes, found).select("id", "vector", "links").toArrow()
    return _recalls(distinct, sample.sort_by("id"), search.threshold)


def _probe_linked_ids(vectors: DataFrame, threshold: float) -> DataFrame:
    """Sort by random-hyperplane sign code and return the ids that link within a small chunk."""

    def compute_sign_codes(column: pa.Array) -> pa.Array:
        codes = np.zeros(len(column), np.int64)
        for dim, rows in _group_by_size(pa.table({"vector": column})):
            planes = np.random.default_rng(dim).normal(size=(dim, _SIGN_BITS))
            signs = normalize_vectors(column.take(rows)) @ planes > 0
            codes[rows] = signs @ (1 << np.arange(_SIGN_BITS))
        return pa.array(codes)

    def find_linked_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_slices(batch["vector"], rows=_SCOUTED_ROWS)
            ):
                for _, rows in _group_by_size(chunk):
                    points = normalize_vectors(chunk["vector"].take(rows))
                    has_link = (points @ points.T >= threshold).sum(axis=1) > 1
                    yield chunk.select(["id"]).take(rows[has_link])

    with_codes = vectors.withColumn(
        "code", sliced_udf(compute_sign_codes, "bigint")("vector")
    )
    sorted_by_code = with_codes.repartitionByRange("code", "id").sortWithinPartitions(
        "code", "id"
    )
    return sorted_by_code.mapInArrow(find_linked_ids, "id bigint")


def _recalls(distinct: DataFrame, sample: pa.Table, threshold: float) -> list[float]:
    """Return the recall of each sampled vector that has at least one true link.

    Found links are already verified, so comparing their count with the true count is sufficient.
    """
    sample_ids = sample["id"].to_numpy()
    probes_by_dim = {
        dim: (idx, normalize_vectors(sample["vector"].take(idx)))
        for dim, idx in _group_by_size(sample)
    }

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sample_ids), np.int64)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["vector"])
        ):
            for dim, rows in _group_by_size(chunk):
                if dim in probes_by_dim:
                    (probe_idx, queries), candidates = probes_by_dim[dim], chunk.take(
                        rows
                    )
                    is_link = (
                        queries @ normalize_vectors(candidates["vector"]).T >= threshold
                    )
                    is_link &= (
                        sample_ids[probe_idx, None] != candidates["id"].to_numpy()
                    )
                    counts[probe_idx] += is_link @ candidates["weight"].to_numpy()
        yield pa.record_batch(
            {"probe": np.flatnonzero(counts), "links": counts[counts > 0]}
        )

    partial_counts = distinct.drop("digest").mapInArrow(
        count_true_links, "probe bigint, links bigint"
    )
    true_counts = partial_counts.groupBy("probe").sum("links").collect()
    found_counts = sample["links"].to_numpy()
    return [
        found_counts[probe] / true_count for probe, true_count in sorted(true_counts)
    ]


def _group_by_size(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    return ((dim, np.flatnonzero(dims == dim)) for dim in np.unique(dims))


def _induced_graph(tile: pa.Table) -> np.ndarray:
    """Return the subgraph of the merged graph induced by the tile's vectors."""
    neighbours = tile["neighbours"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), tile["id"].combine_chunks())
    sources = neighbours.value_parent_indices().filter(targets.is_valid())
    return to_padded_adjacency(
        sources.to_numpy(), targets.drop_null().to_numpy(), len(tile)
    )


def _earlier_cell_bitmaps(tile: pa.Table) -> np.ndarray:
    """Return a bitmap of each row's cells that sort before the tile's cell."""
    cells = tile["cells"].combine_chunks()
    cell_ids = cells.flatten().to_numpy()
    rows = cells.value_parent_indices().to_numpy()
    is_earlier = cell_ids < tile["cell"][0].as_py()
    unique_cells, cell_idx = np.unique(cell_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(unique_cells)), bool)
    membership[rows[is_earlier], cell_idx] = True
    return np.packbits(membership, axis=1)
