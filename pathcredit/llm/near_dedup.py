"""Group documents into near-duplicate classes using Order MinHash and banded alignment.

The result matches an all-pairs comparison within every LSH bucket, with no cap on bucket size,
but is computed without enumerating those pairs:

1. Deduplicate texts with identical word sequences.
2. Align every text with the pivot (smallest id) of each of its buckets. This connects a group of
   duplicates of any size in linear time.
3. Prune texts that share too few k-mers with all other classes combined. This empties the
   buckets that result only from shared boilerplate.
4. Combine heavily overlapping buckets into a bucket group (the ``crowd`` column), within which
   each pair of texts is compared only once.
5. Compare each group in tiles of bounded size, across classes only. Tiles grow with the group,
   keeping each text's replication factor constant until they reach their maximum size.

Within a tile, word overlap is still computed for every cross-class pair of texts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.llm.batches import sliced_udf, sanitize_text
from pathcredit.llm.components import component_roots
from pathcredit.llm.order_minhash import OrderMinHash
from pathcredit.llm.spread import (
    assign_blocks,
    salted_join,
    split_by_bitmap_filter,
    tiles,
    with_key_aggregates,
)
from pathcredit.llm.storage import Materializer, workspace
from pathcredit.sources.scratch import materialize

BLOCK_KMERS = 1 << 16
# Maximum factor by which the block size may grow for large bucket groups.
BLOCK_GROWTH = 16


def near_duplicate_classes(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_kmers: int = BLOCK_KMERS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``kept`` and ``n_rows``.

    A class is a connected component of near duplicates. Its smallest id is the ``class_id`` and
    identifies the document to keep. ``block_kmers`` sets the tile size without affecting results.

    Long texts are not truncated. A text shorter than a k-mer counts as a single k-mer. Texts
    without words are duplicates only if they are equal, with null treated as empty. Rows sharing
    an id form one document, using the text with the smallest hash, and ``n_rows`` counts them.
    Rows with a null id cannot be assigned to a class and are excluded. Other columns are not
    read, and empty input returns no rows.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("version"),
        sanitize_text("text").alias("text"),
    )
    sketch_udf = sliced_udf(minhash.sketch, "digest binary, buckets array<bigint>")
    with workspace(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            texts.select("id", "version", sketch_udf("text").alias("sketch"))
        )
        exact_groups = store(_group_exact_duplicates(sketches))
        members = store(_find_candidate_buckets(sketches, exact_groups, store))
        encoded = store(_encode_candidates(texts, members, minhash))

        pivot_roots = component_roots(
            _find_pivot_links(members, encoded, minhash), store
        )
        non_pivots = members.where("bucket_size > 2 AND id != pivot").select(
            "bucket", "id"
        )
        candidates = store(
            _find_cross_class_candidates(non_pivots, encoded, pivot_roots, minhash)
        )
        bucket_groups = store(_group_overlapping_buckets(candidates, store))
        blocks = assign_blocks(
            bucket_groups,
            "crowd",
            "class_id",
            F.col("length"),
            block_kmers,
            BLOCK_GROWTH,
        )
        links = (
            tiles(blocks.join(encoded.select("id", "words"), "id"))
            .repartition("crowd", "low", "high")
            .groupBy("crowd", "low", "high")
            .applyInArrow(lambda tile: minhash.link_tile(tile), "a bigint, b bigint")
        )
        roots = _compose_roots(pivot_roots, component_roots(links, store))
        classes = salted_join(
            exact_groups,
            roots.withColumnRenamed("node", "first"),
            "first",
            "id",
            "left",
        )
        classes = classes.selectExpr(
            "id AS doc_id", "coalesce(root, first) AS class_id", "n_rows"
        )
        return materialize(
            classes.selectExpr(
                "doc_id", "class_id", "doc_id = class_id AS kept", "n_rows"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per near-duplicate class, with all its columns, and every row with a null id.

    Only rows that are candidates for removal are shuffled.
    """
    affected = near_duplicate_classes(docs, minhash).where("NOT kept OR n_rows > 1")
    candidates, unaffected = split_by_bitmap_filter(docs, affected, "doc_id")
    dropped_ids = affected.where("NOT kept").select("doc_id")
    rows = candidates.selectExpr(
        "doc_id", "xxhash64(text) AS version", "struct(*) AS row"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("version", F.to_json("row"))
    )
    unique_by_id = (
        rows.where("doc_id IS NOT NULL").withColumn("place", row_num).where("place = 1")
    )
    deduplicated = unique_by_id.join(dropped_ids, "doc_id", "left_anti").select("row.*")
    return unaffected.union(deduplicated).union(
        candidates.where(F.col("doc_id").isNull())
    )


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one row per id, where ``first`` is the smallest id with the same word sequence."""
    min_version = F.min(F.struct("version", "sketch.digest")).alias("chosen")
    digests = sketches.groupBy("id").agg(min_version, F.count("*").alias("n_rows"))
    digests = digests.select("id", "chosen.*", "n_rows")
    return with_key_aggregates(
        digests, "digest", "id", F.min("id").alias("first")
    ).drop("digest")


def _find_candidate_buckets(
    sketches: DataFrame, exact_groups: DataFrame, store: Materializer
) -> DataFrame:
    """Return the members of buckets with multiple distinct texts; ``pivot`` is the smallest id."""
    join_keys = ["id", "version"]
    distinct = sketches.join(
        exact_groups.where("id = first").select(*join_keys), join_keys
    ).dropDuplicates(join_keys)
    members = store(distinct.select("id", "sketch.buckets"))
    members = members.select("id", F.explode("buckets").alias("bucket"))
    aggs = F.min("id").alias("pivot"), F.count("*").alias("bucket_size")
    shared_buckets = store(
        members.groupBy("bucket").agg(*aggs).where("bucket_size > 1")
    )
    return salted_join(
        split_by_bitmap_filter(members, shared_buckets, "bucket")[0],
        shared_buckets,
        "bucket",
        "id",
    )


def _encode_candidates(
    texts: DataFrame, members: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the encoded ``words`` and ``length`` of each text that has a candidate match."""
    encode_udf = sliced_udf(minhash.encode, "words binary, length bigint")
    candidates, _ = split_by_bitmap_filter(texts, members, "id")
    return (
        candidates.select("id", "version", encode_udf("text").alias("encoded"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("id").orderBy("version"))
        )
        .where("place = 1")
        .join(members.select("id").distinct(), "id")
        .select("id", "encoded.*")
    )


def _find_pivot_links(
    members: DataFrame, encoded: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return verified links to bucket pivots, comparing at most one pair per text and sketch."""
    pairs = members.where("id != pivot").select("id", "pivot").distinct()
    pivots = encoded.selectExpr("id AS pivot", "words AS pivot_words")
    encoded_pairs = salted_join(pairs, pivots, "pivot", "id").join(encoded, "id")
    is_near_duplicate = sliced_udf(minhash.verify, "boolean")("words", "pivot_words")
    return encoded_pairs.where(is_near_duplicate).selectExpr("id AS a", "pivot AS b")


def _find_cross_class_candidates(
    members: DataFrame, encoded: DataFrame, roots: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return ``id``, ``class_id``, ``length`` and ``buckets`` for possible cross-class matches.

    A k-mer exclusive to one class can never match in another. Each such k-mer is counted only for
    the smallest and largest id containing it, which avoids a join on k-mers and keeps the pruning
    conservative.
    """
    texts = (
        encoded.join(
            members.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id"
        )
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id", "coalesce(root, id) AS class_id", "length", "buckets", "words"
        )
    )
    kmers_udf = sliced_udf(minhash.labelled_kmers, "array<bigint>")
    exclusive_counts = (
        texts.select(
            "id", "class_id", F.explode_outer(kmers_udf("words")).alias("kmer")
        )
        .groupBy("kmer")
        .agg(
            F.expr("min(class_id) = max(class_id) AS one_class"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
        )
        .where("one_class")
        .groupBy("low", "high")
        .count()
        .selectExpr("explode(array_distinct(array(low, high))) AS id", "count")
        .groupBy("id")
        .agg(F.sum("count").alias("private"))
    )
    can_match = (
        F.zeroifnull("private")
        <= (F.col("length") + minhash.kmer_words - 1) * minhash.breakable
    )
    return (
        texts.drop("words")
        .join(exclusive_counts, "id", "left")
        .where(can_match)
        .drop("private")
    )


def _group_overlapping_buckets(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return one row per text and bucket group (``crowd``), with its ``buckets`` in that group.

    Long boilerplate produces one bucket per sketch with nearly the same texts. Each multi-class
    bucket is grouped by the smallest id that shares such a bucket with any of its texts. A group
    that would produce more pairs than its individual buckets is split back into those buckets.
    """
    members = texts.selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    aggs = F.min("id").alias("met"), F.expr("min(class_id) < max(class_id) AS mixed")
    members = with_key_aggregates(members, "bucket", "id", *aggs, having="mixed")
    members = store(
        members.withColumn("met", F.min("met").over(Window.partitionBy("id")))
    )
    members = store(
        with_key_aggregates(members, "bucket", "id", F.min("met").alias("crowd"))
    )
    doc_cols = "id", "class_id", "length"
    grouped = members.groupBy("crowd", *doc_cols).agg(
        F.collect_list("bucket").alias("buckets")
    )
    savings = (
        _count_cross_class_pairs(members, "crowd", "bucket")
        .select("crowd", "pairs")
        .union(_count_cross_class_pairs(grouped, "crowd").selectExpr("crowd", "-pairs"))
        .groupBy("crowd")
        .agg(F.expr("sum(pairs) >= 0 AS pays"))
    )
    split_expr = "explode(if(pays, array(buckets), transform(buckets, one -> array(one)))) AS part"
    return (
        salted_join(grouped, savings, "crowd", "id")
        .selectExpr("*", split_expr)
        .selectExpr("if(pays, crowd, part[0]) AS crowd", *doc_cols, "part AS buckets")
    )


def _count_cross_class_pairs(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ordered ``pairs`` of rows from different classes within each group."""
    class_sizes = df.groupBy(*group_cols, "class_id").count()
    return class_sizes.groupBy(*group_cols).agg(
        F.expr("pow(sum(count), 2) - sum(pow(count, 2)) AS pairs")
    )


def _compose_roots(roots: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each node's root after applying the component merges in ``updates`` to ``roots``."""
    merged = updates.selectExpr("node AS root", "root AS merged")
    joined = salted_join(roots, merged, "root", "node", "left")
    return joined.selectExpr("node", "coalesce(merged, root) AS root").unionByName(
        updates
    )
