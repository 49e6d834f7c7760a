"""Channel shares under the first-touch, last-touch and Markov models.

An attribution table has one ``attribution_percent`` (a fraction) per ``attribution_model`` and
``channel``. Shares are rounded to two decimals, so a model's shares may not sum to exactly 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.shares import share_of_total
from pathcredit.operators.chain import transition_counts, transition_matrix
from pathcredit.operators.removal import MARKOV_CHAIN, markov_attribution
from pathcredit.operators.tally import FIRST_TOUCH, LAST_TOUCH
from pathcredit.sources.scratch import materialize

SINGLE_TOUCH_MODELS = (FIRST_TOUCH, LAST_TOUCH)
MODELS = (*SINGLE_TOUCH_MODELS, MARKOV_CHAIN)
ATTRIBUTION_KEY = ("attribution_model", "channel")

_CHANNEL_COLUMN_BY_MODEL = {
    FIRST_TOUCH: "first_interaction",
    LAST_TOUCH: "last_interaction",
}


def heuristic_attribution(
    journeys: DataFrame,
    by: Sequence[str] = (),
    models: Sequence[str] = SINGLE_TOUCH_MODELS,
) -> DataFrame:
    """Compute each channel's first-touch and last-touch share of conversions in one scan."""
    stack_args = ", ".join(
        f"'{model}', {_CHANNEL_COLUMN_BY_MODEL[model]}" for model in models
    )
    counts = (
        journeys.where("conversion = 1")
        .select(*by, F.expr(f"stack({len(models)}, {stack_args}) AS (measure, target)"))
        .groupBy(*by, "measure", "target")
        .agg(F.expr("count(*) AS total"))
    )
    return end_shares(counts, by)


def end_shares(
    counts: DataFrame, by: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Compute first-touch and last-touch shares from aggregated counts."""
    share = share_of_total("total", [*by, "measure"])
    return (
        counts.where(f"measure IN ('{FIRST_TOUCH}', '{LAST_TOUCH}')")
        .select(*by, "measure", "target", F.round(share, 2) if rounded else share)
        .toDF(*by, *ATTRIBUTION_KEY, "attribution_percent")
    )


def markov_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Markov shares from aggregated counts."""
    return markov_attribution(transition_matrix(transition_counts(counts, by), by), by)


def compute_shares_from_stored_counts(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute shares for all three models. ``counts`` should be cheap to read twice."""
    return end_shares(counts, by).unionByName(markov_shares(counts, by))


def compute_attribution(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute shares for all three models, materializing ``counts`` to avoid recomputation."""
    return compute_shares_from_stored_counts(materialize(counts), by)


def credit(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`compute_attribution` shares with rounded counts of attributed conversions."""
    counts = materialize(counts)
    first_touch_counts = counts.where(f"measure = '{FIRST_TOUCH}'").select(*by, "total")
    conversions = F.zeroifnull(F.sum("total").over(Window.partitionBy(*by)))
    return (
        compute_shares_from_stored_counts(counts, by)
        .unionByName(first_touch_counts, allowMissingColumns=True)
        .withColumn(
            "conversions_attributed",
            F.round(F.col("attribution_percent") * conversions),
        )
        .where("total IS NULL")
        .drop("total")
    )


def compare_attribution(
    counts: DataFrame, before_col: str, after_col: str
) -> DataFrame:
    """Compare all three models across two logs, distinguished by the boolean ``after`` column.

    Shares are returned in ``before_col`` and ``after_col``. ``status`` is new, gone or kept.
    """
    status = (
        "CASE WHEN every(after) THEN 'new' WHEN any(after) THEN 'kept' ELSE 'gone' END"
    )
    return (
        compute_attribution(counts, ["after"])
        .groupBy(*ATTRIBUTION_KEY)
        .agg(
            F.expr(f"max(IF(after, NULL, attribution_percent)) AS {before_col}"),
            F.expr(f"max(IF(after, attribution_percent, NULL)) AS {after_col}"),
            F.expr(f"{status} AS status"),
        )
    )


def attribution_shift(counts: DataFrame) -> DataFrame:
    """Compute the change in each share between two sets of counts. A missing share counts as 0."""
    shift = (
        "round(coalesce(percent_after, 0) - coalesce(percent_before, 0), 2) AS shift"
    )
    comparison = compare_attribution(counts, "percent_before", "percent_after")
    return comparison.selectExpr("* EXCEPT (status)", shift, "status")
