"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.reports`."""

from pathcredit.plans.common_sql import (
    MICROS_PER_DAY,
    TOUCH_ORDER_BY,
    JOURNEYS_CTE,
    statement,
    to_utc,
)

BASE_CONVERSION_RATE = statement(
    JOURNEYS_CTE,
    result="""
    SELECT outcome AS conversion, if(outcome = 0, 'Impression', 'Conversion') AS interaction_type,
        n AS count, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10 AS percent
    FROM (SELECT outcome, count(*) AS n FROM journeys GROUP BY outcome)""",
)

CONVERSION_SHARE = f"""
SELECT interaction_type, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10 AS percent
FROM (SELECT interaction_type, sum(count) AS n FROM ({BASE_CONVERSION_RATE}) GROUP BY ALL)"""

CONVERSIONS_BY_DATE = f"""
SELECT count(*) AS count, 'Conversion' AS interaction_type, {to_utc("time")}::DATE AS date
FROM touches WHERE conversion = 1 GROUP BY ALL ORDER BY date NULLS FIRST"""

_CONVERSION_RATE_AGGS = """count(*) AS journeys, count(*) FILTER (converts) AS converting_journeys,
    count(*) FILTER (converts) / count(*) AS conversion_rate"""

TOP_CONVERSION_PATHS = statement(
    JOURNEYS_CTE,
    result=f"""
    SELECT row_number() OVER (ORDER BY converting_journeys DESC, route)::INT AS rank, *
    FROM (SELECT route, {_CONVERSION_RATE_AGGS} FROM journeys GROUP BY route)
    WHERE converting_journeys > 0 QUALIFY rank <= 100""",
)

_ADS_CTE = f"""{JOURNEYS_CTE},
ads AS (
    SELECT converts, a.* FROM journeys j JOIN (
        SELECT uid, count(*) FILTER (conversion = 0) AS ad_touches,
            coalesce(list(DISTINCT channel) FILTER (conversion = 0 AND channel IS NOT NULL), [])
                AS seen
        FROM log GROUP BY uid) a ON j.uid IS NOT DISTINCT FROM a.uid)"""

CONVERSION_BY_JOURNEY_LENGTH = statement(
    _ADS_CTE,
    result=f"SELECT ad_touches, len(seen) AS channels, {_CONVERSION_RATE_AGGS} FROM ads GROUP BY ALL",
)

CHANNEL_PAIR_LIFT = statement(
    _ADS_CTE,
    """pairs AS (
        SELECT DISTINCT channel_a, unnest(seen) AS channel_b
        FROM (SELECT seen, unnest(seen) AS channel_a FROM ads))""",
    """rates AS (
        SELECT channel_a, channel_b, count(*) FILTER (a AND b) AS journeys_both,
            avg(converts::INT) FILTER (a AND b) AS rate_both,
            avg(converts::INT) FILTER (NOT b) AS rate_a_only,
            avg(converts::INT) FILTER (NOT a) AS rate_b_only
        FROM (
            SELECT *, list_contains(seen, channel_a) AS a, list_contains(seen, channel_b) AS b
            FROM pairs JOIN ads ON list_has_any(seen, [channel_a, channel_b])
            WHERE channel_a < channel_b)
        GROUP BY ALL)""",
    result="""
    SELECT *,
        CASE WHEN rate_a_only + rate_b_only > 0
            THEN rate_both / greatest(rate_a_only, rate_b_only) END AS lift
    FROM rates""",
)

CHANNEL_ASSISTS = statement(
    JOURNEYS_CTE,
    result="""
    SELECT channel, count(*) AS converting_journeys,
        count(*) FILTER (channel = channels[1]) AS opened,
        count(*) FILTER (channel = channels[-1]) AS closed,
        count(*) FILTER (list_contains(channels[:-2], channel)) AS assisted,
        count(*) FILTER (list_unique(channels) = 1) AS alone,
        assisted / nullif(closed, 0) AS assist_ratio
    FROM (SELECT channels, unnest(list_distinct(channels)) AS channel FROM journeys WHERE converts)
    GROUP BY channel""",
)

EXPOSURE_FREQUENCY_RESPONSE = """
WITH marked AS (
    SELECT *, coalesce(time, '-infinity') AS moment,
        min(moment) FILTER (conversion = 1) OVER (PARTITION BY uid) AS converted
    FROM touches),
exposed AS (
    SELECT channel, converted, count(*) AS exposures FROM marked
    WHERE conversion = 0 AND channel IS NOT NULL AND moment <= coalesce(converted, 'infinity')
    GROUP BY uid, channel, converted)
SELECT channel, exposures, count(*) AS users, count(converted) AS converted_users,
    count(converted) / count(*) AS conversion_rate
FROM exposed GROUP BY ALL"""

FREQUENT_CHANNEL_SEQUENCES = statement(
    JOURNEYS_CTE,
    """placed AS MATERIALIZED (
        SELECT uid, unnest(channels) AS channel, generate_subscripts(channels, 1) AS place
        FROM journeys WHERE converts)""",
    "converting AS MATERIALIZED (SELECT count(*) FROM journeys WHERE converts)",
    """matches(uid, channels, place) AS (
        SELECT uid, []::VARCHAR[], 0::BIGINT FROM journeys WHERE converts
        UNION ALL
        FROM (
            SELECT m.uid, channels || [channel] AS longer, min(p.place)
            FROM matches m JOIN placed p ON m.uid IS NOT DISTINCT FROM p.uid AND p.place > m.place
            WHERE len(channels) < 4 GROUP BY ALL)
        QUALIFY 100 * count(*) OVER (PARTITION BY longer) >= greatest(200, (FROM converting)))""",
    result="""
    SELECT channels, count(*) AS converting_journeys, count(*) / (FROM converting) AS support
    FROM matches WHERE len(channels) >= 2 GROUP BY channels""",
)

COHORT_CONVERSION_LAG = f"""
WITH users AS (
    SELECT date_trunc('week', {to_utc("min(time)")})::DATE AS cohort_week,
        first(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS first_channel,
        ((epoch_us(min(time) FILTER (conversion = 1)) - epoch_us(min(time))) // {MICROS_PER_DAY})::INT
            AS lag_days
    FROM touches WHERE time IS NOT NULL GROUP BY uid)
SELECT *, sum(users) OVER cohort::BIGINT AS cohort_users,
    if(lag_days IS NULL, NULL,
        sum(users) OVER (cohort ORDER BY lag_days NULLS LAST) / sum(users) OVER cohort)
        AS cumulative_rate
FROM (SELECT *, count(*) AS users FROM users GROUP BY ALL)
WINDOW cohort AS (PARTITION BY cohort_week, first_channel)"""
