"""Bootstrap confidence intervals for channel shares.

Journeys are hashed by uid into a few thousand buckets and aggregated once per bucket. Like
journeys, buckets are independent samples, so resampling whole buckets estimates the same variance
at a cost that does not depend on the size of the log. With fewer journeys than buckets, nearly
every non-empty bucket contains a single journey.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.operators.absorbing import exact_attribution_by_group
from pathcredit.operators.attribution import ATTRIBUTION_KEY, end_shares
from pathcredit.operators.chain import transition_counts
from pathcredit.operators.tally import COUNT_KEY, tally
from pathcredit.sources.scratch import materialize

MARKOV_EXACT = "markov_exact"
BUCKETS = 4096


def confidence_intervals(
    touches: DataFrame, resamples: int = 400, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return unrounded first-touch, last-touch and exact Markov shares with percentile bounds."""
    bucketed = touches.withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(uid), {BUCKETS}))")
    )
    by = ["resample"]
    counts = materialize(
        _resample(materialize(tally(bucketed, ["bucket"])), resamples, seed)
    )
    markov = exact_attribution_by_group(transition_counts(counts, by), by).selectExpr(
        *by, f"'{MARKOV_EXACT}' AS attribution_model", "channel", "attribution_percent"
    )
    resampled_share = "IF(resample > 0, attribution_percent, NULL)"
    shares = (
        end_shares(counts, by, rounded=False)
        .unionByName(markov)
        .groupBy(*ATTRIBUTION_KEY)
        .agg(
            F.expr(
                "max(IF(resample = 0, attribution_percent, NULL)) AS attribution_percent"
            ),
            F.expr(f"sort_array(collect_list({resampled_share})) AS drawn"),
        )
    )
    # Index from the end of the array, since shares missing from a resample are implicit zeros.
    tail_size = int(resamples * (1 - confidence) / 2)
    return shares.selectExpr(
        *ATTRIBUTION_KEY,
        "attribution_percent",
        f"coalesce(try_element_at(drawn, {tail_size - resamples}), 0) AS lower_percent",
        f"coalesce(try_element_at(drawn, {-tail_size - 1}), 0) AS upper_percent",
    )


def _resample(bucket_counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return counts per ``resample``. Resample 0 uses each bucket once, giving the original log."""
    bucket_ids = bucket_counts.agg(F.expr("sort_array(collect_set(bucket))")).first()[0]

    @F.arrow_udf("array<bigint>")
    def resample_totals(buckets: pa.Array, totals: pa.Array) -> pa.Array:
        probabilities = np.full(len(bucket_ids), 1 / len(bucket_ids))
        weights = np.ones((BUCKETS, resamples + 1))
        rng = np.random.default_rng(seed)
        weights[bucket_ids, 1:] = rng.multinomial(
            len(bucket_ids), probabilities, resamples
        ).T
        rows = zip(
            buckets.to_numpy(zero_copy_only=False),
            totals.to_numpy(zero_copy_only=False),
        )
        sums = [(total @ weights[bucket]).astype(np.int64) for bucket, total in rows]
        return pa.array(sums, pa.list_(pa.int64()))

    return (
        bucket_counts.groupBy(*COUNT_KEY)
        .agg(F.expr("collect_list(struct(bucket, total)) AS parts"))
        .select(
            *COUNT_KEY,
            F.posexplode(resample_totals("parts.bucket", "parts.total")).alias(
                "resample", "total"
            ),
        )
        .where("total > 0")
    )
