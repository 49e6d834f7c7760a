"""Skew-resistant joins and aggregations that stay balanced when a key has a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 1024
# Maximum number of 64-bit rows in the ``split_by_bitmap_filter`` bitmap, regardless of input size.
BITMAP_ROWS = 1 << 20
# If growth is allowed, the block size increases once a group would exceed this many blocks.
FEW_BLOCKS = 16


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using salting to avoid skew.

    The salt is a hash of the ``spread`` column. Each lookup row is replicated only for the salts
    that occur with its key, so rare keys add no overhead and no hot-key detection is needed.
    """
    salted = _add_salt(rows, spread)
    salts_by_key = salted.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    return _join_salted(salted, table.join(salts_by_key, key), key, how)


def with_key_aggregates(
    rows: DataFrame, key: str, spread: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add per-key aggregates to each row.

    Unlike a window function, this does not shuffle all rows of a key into one partition. Only rows
    whose key's aggregates satisfy ``having`` are returned.
    """
    salted = _add_salt(rows, spread)
    aggregated = salted.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return _join_salted(salted, aggregated.where(having), key, "inner")


def split_by_bitmap_filter(
    rows: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates whose integer key may be in ``listed``, and non-matches.

    A broadcast bitmap of bounded size avoids shuffling wide rows. False positives increase as it
    fills, so an exact join must follow, but only the candidates need to be shuffled for that join.
    """
    position = F.pmod(F.coalesce(F.col(key).cast("bigint"), F.lit(0)), 64 * BITMAP_ROWS)
    word_index = F.shiftright(position, 6).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int")
    )
    bitmap = listed.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    probes = rows.select(F.struct("*").alias("row"), word_index, bit_mask.alias("bit"))
    probes = probes.join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.expr("coalesce(bits & bit, 0) != 0")
    return probes.where(is_candidate).select("row.*"), probes.where(
        ~is_candidate
    ).select("row.*")


def assign_blocks(
    rows: DataFrame, group: str, label: str, size: Column, limit: int, growth: int = 1
) -> DataFrame:
    """Hash-partition each group's rows by ``id`` into ``blocks`` of total size about ``limit`` each.

    Rows with the same non-null ``label`` do not need to be compared with each other. Rows with a
    group's largest label by size get separate blocks, numbered after the ``active`` blocks that
    hold the rest. In large groups, blocks grow to ``growth`` times the limit before more are added.
    """
    block_size = f"least(greatest(total / {FEW_BLOCKS}, {limit}), {limit * growth})"
    layout = (
        rows.groupBy(group, F.col(label).alias("label"))
        .agg(F.sum(size).alias("size"))
        .groupBy(group)
        .agg(
            F.expr("max(struct(nvl2(label, size, 0) AS size, label)) AS top"),
            F.sum("size").alias("total"),
        )
        .selectExpr(
            group,
            "top.label AS largest",
            f"ceil(top.size / {block_size}) AS settled",
            f"ceil((total - top.size) / {block_size}) AS active",
        )
    )
    row_hash = f"xxhash64(id, {group})"
    block = f"if({label} = largest, active + pmod({row_hash}, settled), pmod({row_hash}, active)) AS block"
    joined = salted_join(rows, layout, group, "id")
    return joined.selectExpr(
        "* EXCEPT (largest, settled)", block, "active + settled AS blocks"
    )


def tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row to every tile, or block pair (``low``, ``high``), that uses its ``block``.

    Each active block is paired with every block in its group, including itself. Inactive blocks
    are not paired with each other. A task then holds only two blocks at a time.
    """
    other_block = F.expr(
        "explode(sequence(0L, if(block < active, blocks, active) - 1))"
    )
    paired = blocks.where("active > 0").withColumn("_other", other_block)
    tile_keys = {
        "low": F.least("block", "_other"),
        "high": F.greatest("block", "_other"),
    }
    return paired.withColumns(tile_keys).drop("_other", "active", "blocks")


def _add_salt(rows: DataFrame, spread: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(spread), SALTS))


def _join_salted(salted: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    replicated = table.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
