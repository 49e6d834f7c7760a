"""Handle data skew by processing heavy keys, which have too many rows for one task, separately.

Shared ids and bots can account for a third of a touch log. Heavy keys are detected by sampling,
which only affects the code path their rows take: both paths give exact results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.functions.joins import null_safe_join
from pathcredit.sources.scratch import materialize

HEAVY_ROWS_SETTING = "spark.pathcredit.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 50_000

# Expected sample count for a key at the threshold, so a key twice as large is almost never missed.
SAMPLED_AT_LIMIT = 100
# Small sets of heavy keys use an IN filter; larger sets use a broadcast join. If there are too
# many to broadcast, every row is treated as heavy.
MAX_LISTED_KEYS = 4096
MAX_BROADCAST_KEYS = 1_000_000
SALTS = 256


def get_heavy_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a task should process at once."""
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


@dataclass(frozen=True)
class KeySplit:
    """A DataFrame split into light-key rows and heavy-key rows."""

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None = None
    heavy_rows: int = 0
    # Predicate matching the heavy keys. None if there are none, or more than MAX_LISTED_KEYS.
    listed: Column | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "KeySplit":
        """Apply a row-wise transformation to both the light and the heavy rows."""
        heavy = None if self.heavy is None else func(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy)

    def join(self, lookup: DataFrame, how: str, nulls_match: bool = True) -> "KeySplit":
        """Join a lookup table with a small, fixed number of rows per key, using an inner or left join.

        Heavy keys matched by ``listed`` avoid a shuffle because their lookup rows are broadcast.
        If there are too many to list, they are salted and their lookup rows replicated per salt.
        """

        def join_on_keys(
            rows: DataFrame, right: DataFrame, how: str, *extra_keys: str
        ) -> DataFrame:
            if nulls_match:
                return null_safe_join(rows, right, [*self.keys, *extra_keys], how)
            return rows.join(right, [*self.keys, *extra_keys], how)

        if self.heavy is None:
            heavy = None
        elif self.listed is not None:
            heavy = join_on_keys(
                self.heavy, F.broadcast(lookup.where(self.listed)), how
            )
        else:
            # The salt is nondeterministic, so materialize it to give both joins the same values.
            salt = F.monotonically_increasing_id() % SALTS
            salted = materialize(self.heavy.withColumn("_salt", salt))
            salted_lookup = join_on_keys(
                lookup, salted.select(*self.keys, "_salt").distinct(), "inner"
            )
            heavy = join_on_keys(salted, salted_lookup, how, "_salt").drop("_salt")
        return replace(self, light=join_on_keys(self.light, lookup, how), heavy=heavy)

    def rows(self) -> DataFrame:
        """Return the union of the light and heavy rows."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)


def split_heavy_keys(rows: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Split ``rows`` into light and heavy keys. Runs one job that scans the key columns."""
    sizes = _heavy_key_sizes(rows, keys)
    heavy_keys = sizes.orderBy(F.desc("size")).take(MAX_LISTED_KEYS + 1)
    if not heavy_keys:
        return KeySplit(keys, rows)
    if len(heavy_keys) <= MAX_LISTED_KEYS:
        heavy_filter = F.xxhash64(*keys).isin([key.fingerprint for key in heavy_keys])
        if dict(rows.dtypes)[keys[0]] == "string":
            # Unlike a hash filter, a value filter supports Parquet predicate pushdown.
            value_filter = null_safe_isin(keys[0], [key.leading for key in heavy_keys])
            heavy_filter = (
                value_filter if len(keys) == 1 else value_filter & heavy_filter
            )
        heavy_row_count = sum(key.size for key in heavy_keys)
        return KeySplit(
            keys,
            rows.where(~heavy_filter),
            rows.where(heavy_filter),
            heavy_row_count,
            heavy_filter,
        )

    sizes = materialize(sizes.drop("leading"))
    heavy_key_count, heavy_row_count = sizes.agg(F.count("*"), F.sum("size")).first()
    if heavy_key_count > MAX_BROADCAST_KEYS:
        return KeySplit(keys, rows.where("false"), rows, rows.count())
    heavy_hashes = F.broadcast(sizes.selectExpr("fingerprint AS _heavy"))
    is_heavy = F.xxhash64(*keys) == F.col("_heavy")
    light, heavy = (
        rows.join(heavy_hashes, is_heavy, how) for how in ("left_anti", "left_semi")
    )
    return KeySplit(keys, light, heavy, heavy_row_count)


def estimate_frequent_values(rows: DataFrame, column: str) -> dict[str | None, int]:
    """Estimate row counts for up to ``MAX_LISTED_KEYS`` values that occur repeatedly in a sample."""
    sizes = _heavy_key_sizes(rows, [column], 2 / SAMPLED_AT_LIMIT).orderBy(
        F.desc("size")
    )
    return {key.leading: key.size for key in sizes.take(MAX_LISTED_KEYS)}


def null_safe_isin(column: str, values: Sequence[str | None]) -> Column:
    """Test whether a string column is in ``values``, which may include None. Never returns null."""
    in_values = F.col(column).isin(
        sorted({value for value in values if value is not None})
    )
    return (
        F.isnull(column) | in_values
        if None in values
        else F.isnotnull(column) & in_values
    )


def _heavy_key_sizes(
    rows: DataFrame, keys: Sequence[str], threshold_ratio: float = 1
) -> DataFrame:
    """Estimate row counts for keys above ``threshold_ratio`` times the heavy-key threshold.

    Returns each key's hash (``fingerprint``), first column (``leading``) and row count (``size``).
    """
    threshold = get_heavy_key_threshold(rows.sparkSession)
    fraction = min(1.0, SAMPLED_AT_LIMIT / threshold)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(
            F.xxhash64(*keys).alias("fingerprint"), F.col(keys[0]).alias("leading")
        )
        .agg(F.expr(f"bigint(count(*) / {fraction!r}d) AS size"))
        .where(f"size > {int(threshold_ratio * threshold)}")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup with unique keys, without shuffling a heavy key to one task."""
    return split_heavy_keys(rows, keys).join(lookup, how, nulls_match).rows()
