"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.attribution`."""

from pathcredit.plans.common_sql import (
    MICROS_PER_DAY,
    SINGLE_TOUCH_SHARES_CTE,
    JOURNEYS_CTE,
    SHARES_CTE,
    TOUCHES,
    statement,
    to_utc,
)
from pathcredit.plans.journeys_sql import BEFORE_AND_AFTER

HEURISTIC_ATTRIBUTION = statement(
    JOURNEYS_CTE, SINGLE_TOUCH_SHARES_CTE, result="SELECT * EXCLUDE (g) FROM end_shares"
)
FIRST_TOUCH_ATTRIBUTION = (
    f"{HEURISTIC_ATTRIBUTION} WHERE attribution_model = 'first_touch'"
)
LAST_TOUCH_ATTRIBUTION = (
    f"{HEURISTIC_ATTRIBUTION} WHERE attribution_model = 'last_touch'"
)

MARKOV_ATTRIBUTION_MERGE = statement(
    SHARES_CTE, result="SELECT * EXCLUDE (g) FROM shares"
)

ATTRIBUTED_CONVERSIONS = statement(
    SHARES_CTE,
    result="SELECT attribution_model, channel, conversions_attributed FROM credit",
)

LOG_AFTER_EACH_BATCH = """
    SELECT g, t.* EXCLUDE (batch_no)
    FROM (SELECT NULL AS g UNION SELECT batch_no FROM touch_batches)
    JOIN (SELECT NULL AS batch_no, * FROM touches UNION ALL FROM touch_batches) t
        ON batch_no IS NULL OR batch_no <= g"""

ATTRIBUTION_REFRESH = statement(
    JOURNEYS_CTE,
    SINGLE_TOUCH_SHARES_CTE,
    log=LOG_AFTER_EACH_BATCH,
    result="""
    SELECT attribution_model, channel,
        last(attribution_percent ORDER BY g NULLS FIRST) AS attribution_percent
    FROM end_shares GROUP BY ALL""",
)

CAMPAIGN_LOGS = "SELECT campaign_id AS g, * FROM touches"
CAMPAIGN_ATTRIBUTION = statement(
    SHARES_CTE,
    log=CAMPAIGN_LOGS,
    result="SELECT g AS campaign_id, * EXCLUDE (g) FROM shares",
)

SEGMENT_ATTRIBUTION = statement(
    SHARES_CTE,
    log="""
    SELECT {'market': market, 'device': device} AS g, touches.*
    FROM touches LEFT JOIN (
        FROM visitors QUALIFY row_number() OVER (PARTITION BY uid ORDER BY
            updated_at DESC NULLS LAST, market DESC NULLS LAST, device DESC NULLS LAST) = 1)
        USING (uid)""",
    result="SELECT g.market, g.device, * EXCLUDE (g) FROM shares",
)

LOOKBACK_ATTRIBUTION = statement(
    SHARES_CTE,
    log=f"""
    FROM (SELECT unnest([1, 7, 30]) AS g, * FROM touches)
    QUALIFY max(epoch_us(time)) OVER (PARTITION BY uid) - epoch_us(time) <= g * {MICROS_PER_DAY}""",
    result="SELECT g AS lookback_days, * EXCLUDE (g) FROM shares",
)

WEEKLY_ATTRIBUTION_BACKFILL = statement(
    SHARES_CTE,
    log=f"""
    FROM (SELECT DISTINCT date_trunc('week', {to_utc("time")})::DATE AS g FROM touches)
    JOIN touches ON {to_utc("time")} < g + 7""",
    result="SELECT g AS week_start, * EXCLUDE (g) FROM shares",
)

ATTRIBUTION_SHIFT = statement(
    SHARES_CTE,
    log=BEFORE_AND_AFTER,
    result="""
    SELECT attribution_model, channel,
        max(attribution_percent) FILTER (g = 0) AS percent_before,
        max(attribution_percent) FILTER (g = 1) AS percent_after,
        round(coalesce(percent_after, 0) - coalesce(percent_before, 0), 2) AS shift,
        CASE WHEN min(g) = 1 THEN 'new' WHEN max(g) = 0 THEN 'gone' ELSE 'kept' END AS status
    FROM shares GROUP BY attribution_model, channel""",
)

CLEANED_ATTRIBUTION = statement(
    SHARES_CTE,
    log=f"""{TOUCHES} UNION ALL
    SELECT 1, * FROM (SELECT DISTINCT * FROM touches WHERE uid != '')
    QUALIFY count(*) OVER (PARTITION BY uid) <= 100""",
    result="""
    SELECT attribution_model, channel, max(attribution_percent) FILTER (g = 0) AS raw_percent,
        max(attribution_percent) FILTER (g = 1) AS clean_percent
    FROM shares GROUP BY ALL""",
)
