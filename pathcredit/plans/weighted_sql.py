"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.weighted`."""

from pathcredit.plans.common_sql import (
    MICROS_PER_DAY,
    ELIGIBLE_TOUCHES_CTE,
    TOUCH_ORDER_BY,
    JOURNEYS_CTE,
    statement,
)

_TOTALS = """
    SELECT channel, sum(credit) AS conversions_attributed,
        sum(credit) / nullif(sum(sum(credit)) OVER (), 0) AS attribution_percent
    FROM credits GROUP BY channel"""


def _build_weighted_attribution_sql(weight_expr: str, among: str = "true") -> str:
    return statement(
        JOURNEYS_CTE,
        f"""placed AS (
            SELECT uid, channel, row_number() OVER (PARTITION BY uid ORDER BY {TOUCH_ORDER_BY}) AS place,
                count(*) OVER (PARTITION BY uid) AS n,
                (max(epoch_us(time)) OVER (PARTITION BY uid) - epoch_us(time)) / {MICROS_PER_DAY} AS age
            FROM log WHERE channel IS NOT NULL AND {among})""",
        f"""credits AS (
            SELECT channel, coalesce(weight / sum(weight) OVER (PARTITION BY j.uid), 1) AS credit
            FROM journeys j LEFT JOIN (SELECT *, ({weight_expr})::DOUBLE AS weight FROM placed) p
                ON j.uid IS NOT DISTINCT FROM p.uid
            WHERE converts)""",
        result=_TOTALS,
    )


LINEAR_ATTRIBUTION = _build_weighted_attribution_sql("1")
TIME_DECAY_ATTRIBUTION = _build_weighted_attribution_sql(
    "pow(0.5, age / 7)", among="time IS NOT NULL"
)
POSITION_BASED_ATTRIBUTION = _build_weighted_attribution_sql(
    "if(place IN (1, n), 0.4, 0.2 / (n - 2))"
)

SHAPLEY_ATTRIBUTION = statement(
    JOURNEYS_CTE,
    """credits AS (
        SELECT unnest(players) AS channel, converts::INT / len(players) AS credit
        FROM (SELECT converts, list_distinct(channels) AS players FROM journeys))""",
    result=_TOTALS,
)

EPISODE_ATTRIBUTION = statement(
    f"""numbered AS (
        SELECT *, sum((conversion = 1)::INT) OVER (
            PARTITION BY uid ORDER BY time DESC, conversion DESC, channel DESC
            ROWS UNBOUNDED PRECEDING) AS episodes_left
        FROM log)""",
    f"""episodes AS (
        SELECT list(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS channels
        FROM numbered WHERE episodes_left > 0 GROUP BY uid, episodes_left)""",
    result="""
    SELECT attribution_model, channel, count(*) AS conversions_attributed,
        count(*) / (SELECT count(*) FROM episodes) AS attribution_percent
    FROM (
        SELECT 'first_touch' AS attribution_model, channels[1] AS channel FROM episodes
        UNION ALL SELECT 'last_touch', channels[-1] FROM episodes)
    GROUP BY attribution_model, channel""",
)

REVENUE_ATTRIBUTION = statement(
    ELIGIBLE_TOUCHES_CTE,
    result="""
    SELECT attribution_model, channel, sum(credit) AS purchases_attributed,
        sum(credit * revenue) AS revenue_in_dollars
    FROM (
        SELECT *, 'linear' AS attribution_model, 1 / n AS credit FROM eligible
        UNION ALL SELECT *, 'first_touch', 1 FROM eligible WHERE place = 1
        UNION ALL SELECT *, 'last_touch', 1 FROM eligible WHERE place = n)
    GROUP BY ALL""",
)
