"""Null-safe equi-joins and Bloom filter prefiltering of join inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizing for a Bloom filter of 64-bit words, giving a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MAX_FILTER_WORDS = 1 << 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys may be in ``lookup_df``, without shuffling ``df``.

    Uses a size-capped broadcast Bloom filter whose false positive rate rises once it saturates.
    There are no false negatives, but callers must follow up with an exact comparison.
    """
    # Cast keys to a common type, since equal values of different types hash differently.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    num_words = min(lookup_df.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word = f"shiftrightunsigned(_hash, 32) % {num_words} AS _word"
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    mask = f"{' | '.join(bits)} AS _mask"
    probe_df, build_df = (
        side.withColumn("_hash", key_hash).selectExpr("*", word, mask)
        for side in (df, lookup_df)
    )
    bloom_df = build_df.groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    candidates_df = probe_df.join(F.broadcast(bloom_df), "_word").where(
        "_bits & _mask = _mask"
    )
    return candidates_df.drop("_hash", "_word", "_mask", "_bits")
