"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.streams`."""

from pathcredit.plans import ingest_sql, journeys_sql, markov_sql, reports_sql
from pathcredit.plans.common_sql import (
    ALL_TOUCHES,
    MICROS_PER_DAY,
    TOUCH_ORDER_BY,
    SHARES_CTE,
    SPEND_CTE,
    round_half_up,
    statement,
)

# These streaming jobs must produce exactly the same final results as their batch equivalents.
STREAM_CSV_INGEST = ingest_sql.CSV_INGEST
STREAM_JOURNEY_UPSERT = journeys_sql.JOURNEY_UPSERT
STREAM_TRANSITION_MATRIX = markov_sql.TRANSITION_MATRIX
STREAM_CONVERSIONS_BY_DATE = reports_sql.CONVERSIONS_BY_DATE

STREAM_ATTRIBUTION_REFRESH = statement(
    SHARES_CTE, log=ALL_TOUCHES, result="SELECT * EXCLUDE (g) FROM shares"
)

STREAM_TOUCH_DEDUP = (
    "SELECT * EXCLUDE (batch_no) FROM touch_batches EXCEPT SELECT * FROM touches"
)

STREAM_CONVERSION_CREDIT = f"""
SELECT c.uid, c.time AS converted_at, channel, campaign_id, a.time AS ad_time
FROM (
    SELECT DISTINCT uid, time FROM touches
    WHERE conversion = 1 AND uid IS NOT NULL AND time IS NOT NULL) c
LEFT JOIN (FROM touches WHERE conversion = 0 AND channel IS NOT NULL) a
    ON a.uid = c.uid AND a.time <= c.time AND epoch_us(a.time) >= epoch_us(c.time) - 7 * {MICROS_PER_DAY}
QUALIFY row_number() OVER (
    PARTITION BY c.uid, c.time ORDER BY a.time DESC, channel DESC, campaign_id DESC NULLS LAST
) = 1"""

STREAM_EXPIRING_JOURNEYS = f"""
WITH gaps AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY uid ORDER BY time) AS gap
    FROM touches WHERE uid IS NOT NULL AND time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7 * {MICROS_PER_DAY}) OVER (PARTITION BY uid ORDER BY time) AS journey
    FROM gaps)
SELECT uid, min(time) AS started_at, max(time) AS ended_at, count(*) AS touches,
    count(*) FILTER (conversion = 1) AS conversion_events,
    first(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS first_interaction,
    last(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS last_interaction
FROM numbered GROUP BY uid, journey"""

STREAM_CAMPAIGN_COST = statement(
    SPEND_CTE,
    result=f"""
    SELECT *, dollar_spend / nullif(conversion_events, 0) AS cost_per_conversion
    FROM (
        SELECT campaign_id, channel, count(*) AS touches,
            count(*) FILTER (conversion = 1) AS conversion_events
        FROM log GROUP BY ALL)
    LEFT JOIN (
        SELECT campaign_id, channel, {round_half_up("sum(dollar_spend)")} AS dollar_spend
        FROM spend GROUP BY campaign_id, channel) USING (campaign_id, channel)""",
)

STREAM_CHANNEL_ACTIVITY = f"""
WITH placed AS (
    SELECT *, floor(epoch(time) / 3600)::BIGINT * 3600 AS hour,
        (SELECT max(epoch_us(e.time)) FROM touch_batches e WHERE e.batch_no < b.batch_no) - {MICROS_PER_DAY}
            AS cutoff
    FROM touch_batches b WHERE time IS NOT NULL)
SELECT to_timestamp(hour) AS hour_start, channel, count(*) AS touches,
    count(*) FILTER (conversion = 1) AS conversion_events
FROM placed WHERE cutoff IS NULL OR (hour + 3600) * 1000000 > cutoff GROUP BY ALL"""
