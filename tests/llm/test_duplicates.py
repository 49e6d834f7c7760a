"""Test text and embedding deduplication against brute-force pairwise comparison."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pathcredit.llm import embedding_dedup, spread
from pathcredit.llm.components import component_roots
from pathcredit.llm.embedding_dedup import GraphSearch, embedding_duplicates
from pathcredit.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from pathcredit.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    lcs_length,
    apply_random_edits,
    generate_text,
    find_connected_components,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def are_near_duplicates(a, b):
    a, b = list(map(hash, a)), list(map(hash, b))
    matches = lcs_length(a, b) if 2 * len(set(a) & set(b)) > len(set(a)) else 0
    return 5 * matches >= 4 * (len(a) + len(b) - matches)


def test_duplicate_classes_match_pairwise_alignment(spark):
    base = generate_text("base", 120)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(base, seed, 1 + seed % 8) for seed in range(60)]
    texts += [f"{passage} {generate_text(seed, 25 + seed)}" for seed in range(25)]
    texts += [apply_random_edits(text, 1, 1) for text in texts[-5:]] + [
        generate_text("alone", 90)
    ]
    source_words = generate_text("drift", 600).split()
    texts += [
        " ".join(source_words[start : start + 104]) for start in range(0, 200, 10)
    ]
    texts += [
        " ".join(source_words[400:500] + source_words[300:400]),
        " ".join(source_words[300:500]),
    ]
    texts += ["echo " * count for count in (50, 55, 100)] + [texts[3]] * 50
    random.Random(2).shuffle(texts)

    words = list(map(split_words, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if words[a] == words[b] or are_near_duplicates(words[a], words[b])
    ]
    roots = find_connected_components(range(len(texts)), edges)
    classes_df = near_duplicate_classes(
        make_df(spark, list(enumerate(texts)), DOCS_SCHEMA), block_kmers=500
    )
    assert_same_rows(
        classes_df, [(node, root, node == root, 1) for node, root in roots.items()]
    )


def test_tile_replication_is_bounded_for_texts_sharing_a_long_passage(
    spark, monkeypatch
):
    passage = generate_text("passage", 200)
    tile_row_counts = []
    texts = [f"{passage} {generate_text(seed, 45 + seed % 20)}" for seed in range(400)]
    texts += [
        apply_random_edits(text, seed, 3) for seed, text in enumerate(texts[100:140])
    ]

    def spy_tiles(blocks_df):
        tile_row_counts.append(spread.tiles(blocks_df).count())
        return spread.tiles(blocks_df)

    monkeypatch.setattr("pathcredit.llm.near_dedup.tiles", spy_tiles)
    classes_df = near_duplicate_classes(
        make_df(spark, list(enumerate(texts)), DOCS_SCHEMA), block_kmers=2000
    )
    expected = [(n, n if n < 400 else n - 300) for n in range(len(texts))]
    assert_same_rows(classes_df.select("doc_id", "class_id"), expected)
    assert 0 < sum(tile_row_counts) <= 17 * len(texts)


def test_detects_word_substitutions_within_edit_distance_threshold(spark):
    rng = random.Random(1)
    vocabulary = generate_text("common", 300).split()
    docs = []
    for percent in (1, 3, 5, 10, 15):
        for pair_index in range(60):
            words = rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=300)
            edited_words = list(words)
            for position in rng.sample(range(300), 3 * percent):
                edited_words[position] = f"other{position}"
            assert are_near_duplicates(words, edited_words) == (percent <= 10)
            docs += enumerate(
                map(" ".join, (words, edited_words)), 1000 * percent + 2 * pair_index
            )
    duplicates = collect_tuples(
        near_duplicate_classes(make_df(spark, docs, DOCS_SCHEMA)).where("NOT kept")
    )
    assert all(
        class_id == doc_id - 1 and doc_id % 2 for doc_id, class_id, *_ in duplicates
    )
    counts = Counter(doc_id // 1000 for doc_id, *_ in duplicates)
    assert [counts[percent] for percent in (1, 3, 5, 15)] == [60, 60, 60, 0] and counts[
        10
    ] >= 54


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(spread, "BITMAP_ROWS", 1)
    long_text = generate_text("long", 60_000)
    prefix = generate_text("opening", 3000)
    expected = [
        (-5, None),
        (3, "!?"),
        (4, "One two"),
        (6, "two one"),
        (7, long_text),
        (10, "said twice"),
    ]
    expected += [
        (65, prefix + generate_text(1, 3000)),
        (66, prefix + generate_text(2, 3000)),
        *[(None, long_text)] * 2,
    ]
    duplicates = [
        (1, None),
        (2, ""),
        (5, "one, TWO"),
        (8, apply_random_edits(long_text, 3, 400)),
        (10, "said twice"),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, duplicates + expected + [(11, "this"), (11, "that")], DOCS_SCHEMA
        )
    )
    deduplicated_df = materialize(drop_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.where("doc_id IS DISTINCT FROM 11").select("doc_id", "text"),
        expected,
    )
    assert deduplicated_df.where("doc_id = 11").count() == 1


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 500),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    roots_df = component_roots(
        make_df(spark, edges * 2, "a bigint, b bigint"), materialize
    )
    assert_same_rows(
        roots_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    counts_df = spread.with_key_aggregates(
        skewed_df, "key", "id", F.count("*").alias("n")
    )
    partition_sizes = collect_tuples(
        counts_df.where("n = 10000").groupBy(F.spark_partition_id()).count()
    )
    assert sum(size for _, size in partition_sizes) == 10_000
    assert max(size for _, size in partition_sizes) < 2000


def generate_vectors_with_duplicates(num_base, num_perturbed, cluster_size):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(num_base, 32))
    perturbed = points[:num_perturbed] + rng.uniform(
        0.1, 0.6, (num_perturbed, 1)
    ) * rng.normal(size=(num_perturbed, 32))
    cluster = points[-1] + 0.1 * rng.normal(size=(cluster_size, 32))
    points = rng.permutation(np.vstack([points, perturbed, cluster, *[points[0]] * 30]))
    points = points.astype(np.float32).astype(float)
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    return list(enumerate(points.tolist())), (
        normalized @ normalized.T >= 0.9
    ) & ~np.eye(len(normalized), dtype=bool)


@pytest.mark.parametrize(
    "search",
    [GraphSearch(), GraphSearch(shard_rows=200, fanout=8)],
    ids=["flat", "tree and tiles"],
)
def test_embedding_link_recall_against_brute_force(spark, search):
    rows, adjacency = generate_vectors_with_duplicates(700, 150, 400)
    result_df = embedding_duplicates(make_df(spark, rows, VECTORS_SCHEMA), search)
    ids, link_counts, components, is_kept, audited_recall, _ = map(
        np.array, zip(*sorted(collect_tuples(result_df)))
    )
    expected_counts = adjacency.sum(axis=1)
    recall = np.mean(
        link_counts[expected_counts > 0] / expected_counts[expected_counts > 0]
    )
    assert (link_counts <= expected_counts).all() and recall >= 0.97
    assert audited_recall[0] == pytest.approx(recall, abs=0.01)
    roots = np.array(
        list(
            find_connected_components(range(len(ids)), np.argwhere(adjacency)).values()
        )
    )
    assert (roots[components] == roots).all() and np.mean(components == roots) >= 0.99
    assert (is_kept == (components == ids)).all()


def test_dense_cluster_links_are_counted_with_linear_work(spark, monkeypatch):
    rng = np.random.default_rng(5)
    tile_row_counts = []
    cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(3000, 32))
    rows = list(enumerate(np.vstack([cluster, rng.normal(size=(600, 32))]).tolist()))

    def spy_tiles(blocks_df):
        tile_row_counts.append(spread.tiles(blocks_df).count())
        return spread.tiles(blocks_df)

    monkeypatch.setattr("pathcredit.llm.embedding_dedup.tiles", spy_tiles)
    search = GraphSearch(overlap=2, shard_rows=100)
    result_df = embedding_duplicates(make_df(spark, rows, VECTORS_SCHEMA), search)
    expected = [(n, 2999, 0) if n < 3000 else (n, 0, n) for n in range(len(rows))]
    assert_same_rows(result_df.select("vec_id", "n_links", "component_id"), expected)
    assert sum(tile_row_counts) < 2 * search.overlap * len(rows)


def sample_vectors_at_cosine(centre, cosine, count, rng):
    orthogonal = rng.normal(size=(count, len(centre)))
    orthogonal -= np.outer(orthogonal @ centre, centre)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * centre + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("fringe", [40, 400])
def test_finds_all_links_in_cluster_with_core_and_border_points(spark, fringe):
    rng = np.random.default_rng(6)
    centre = np.eye(64)[0]
    cluster = [
        sample_vectors_at_cosine(centre, 0.999, 1500, rng),
        sample_vectors_at_cosine(centre, 0.96, fringe, rng),
    ]
    points = (
        np.vstack([*cluster, rng.normal(size=(200, 64))])
        .astype(np.float32)
        .astype(float)
    )
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected_counts = (normalized @ normalized.T >= 0.9).sum(axis=1) - 1
    vectors_df = make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    result = sorted(
        collect_tuples(embedding_duplicates(vectors_df, GraphSearch(shard_rows=200)))
    )
    assert sum(row[1] for row in result) == expected_counts.sum()
    expected = [
        (n, link_count, 0 if link_count else n)
        for n, link_count in enumerate(expected_counts)
    ]
    assert [row[:3] for row in result] == expected


def test_disconnected_block_graph_falls_back_to_exact_search():
    common_fields = {
        "weight": 1,
        "cell": 0,
        "cells": [0],
        "block": 0,
        "low": 0,
        "high": 0,
    }
    rows = [
        {"id": n, "vector": [1.0, n / 100], "neighbours": [n ^ 1], **common_fields}
        for n in range(6)
    ]
    tile = pa.Table.from_pylist(rows).append_column("ball", pa.nulls(6, pa.int64()))
    assert GraphSearch().search(tile)["links"].to_pylist() == [5] * 6


def test_failed_final_audit_falls_back_to_exact_search(spark):
    rows, adjacency = generate_vectors_with_duplicates(300, 300, 0)
    low_recall_search = GraphSearch(overlap=1, degree=4, beam=1, attempts=1)
    result = sorted(
        collect_tuples(
            embedding_duplicates(
                make_df(spark, rows, VECTORS_SCHEMA), low_recall_search
            )
        )
    )
    assert [row[1] for row in result] == adjacency.sum(axis=1).tolist()


def test_failed_audit_retries_with_wider_search(spark):
    vectors_df = make_df(
        spark, generate_vectors_with_duplicates(300, 300, 0)[0], VECTORS_SCHEMA
    )
    low_recall_search = GraphSearch(
        overlap=1, shard_rows=300, degree=4, beam=1, attempts=4
    )
    with pytest.warns(RuntimeWarning, match="audited recall"):
        single_attempt_df = embedding_duplicates(
            vectors_df, replace(low_recall_search, attempts=1)
        )
    retried_df = embedding_duplicates(vectors_df, low_recall_search)
    assert (
        single_attempt_df.first().audited_recall
        < 0.95
        <= retried_df.first().audited_recall
    )


class NoMatchSearch(GraphSearch):
    def search(self, tile):
        return super().search(tile)[:0]


@pytest.mark.parametrize(
    ("crowd", "audit_rows"), [(0, 32), (600, 2048)], ids=["rare", "crowded"]
)
def test_audit_detects_single_missed_pair(spark, crowd, audit_rows):
    rng, axes = np.random.default_rng(7), np.eye(64)
    pair = sample_vectors_at_cosine(axes[1], 0.99, 2, rng)
    points = np.vstack(
        [
            pair,
            rng.normal(size=(150, 64)),
            sample_vectors_at_cosine(axes[0], 0.999, crowd, rng),
        ]
    )
    no_match_search = NoMatchSearch(shard_rows=200, audit_rows=audit_rows, min_recall=0)
    reverse_sampling_order = (
        spark.range(len(points)).orderBy(F.xxhash64("id").desc()).collect()
    )
    rows = [
        (row.id, point) for row, point in zip(reverse_sampling_order, points.tolist())
    ]
    assert (
        embedding_duplicates(make_df(spark, rows, VECTORS_SCHEMA), no_match_search)
        .first()
        .audited_recall
        == 0
    )


def test_audit_scans_once_when_links_are_sparse(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(50_000, 64)).astype(np.float32)
    sample_sizes = []
    points[:20] = points[20:40] + 0.25 * points[40:60]
    vectors = pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    original_recalls = embedding_dedup._recalls

    def spy_recalls(distinct, sample, threshold):
        sample_sizes.append(len(sample))
        return original_recalls(distinct, sample, threshold)

    monkeypatch.setattr(embedding_dedup, "_recalls", spy_recalls)
    linked_rows = (
        embedding_duplicates(spark.createDataFrame(vectors))
        .where("n_links > 0")
        .collect()
    )
    assert len(sample_sizes) == 1 and sample_sizes[0] <= GraphSearch().audit_rows
    assert sorted(row.vec_id for row in linked_rows) == list(range(40))
    assert linked_rows[0].audited_recall == 1 and linked_rows[0].audited_vectors >= 10


def test_blocks_of_oversized_cell_are_compared_by_graph_search(monkeypatch):
    common_fields = {"weight": 1, "cell": 0, "cells": [0], "low": 0, "high": 1}
    rows = [
        {
            "id": n,
            "vector": [1.0, n / 100],
            "block": n % 2,
            "neighbours": [n + 2],
            **common_fields,
        }
        for n in range(8)
    ]
    tile = pa.Table.from_pylist(rows).append_column("ball", pa.nulls(8, pa.int64()))
    assert GraphSearch().search(tile)["links"].to_pylist() == [4] * 8
    monkeypatch.setattr(embedding_dedup, "range_search", lambda *args: False)
    assert not len(GraphSearch().search(tile))


def test_recall_is_null_without_links(spark):
    vectors_df = make_df(spark, list(enumerate(np.eye(8).tolist())), VECTORS_SCHEMA)
    result_df = embedding_duplicates(vectors_df).select("n_links", "audited_recall")
    assert collect_tuples(result_df) == [(0, None)] * 8
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (11, [3e38, 1e37]),
        (12, [1e-40, 0.0]),
    ]
    rows += [
        (13, [1.0, 0.0, 0.0]),
        *[(14, [0.0, 1.0])] * 2,
        (None, [1.0, 0.0]),
        (15, [-1.0, 0.0]),
    ]
    result_df = embedding_duplicates(
        with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    )
    assert_same_rows(
        result_df.drop("audited_recall", "audited_vectors"),
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 13, 15, None]
            ),
            *[(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)],
            *[(14, 1, 14, True)] * 2,
        ],
    )
