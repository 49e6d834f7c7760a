"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.ingest`."""

from pathcredit.plans.common_sql import (
    JOURNEYS_CTE,
    SPEND_CTE,
    statement,
    strip_whitespace,
)

PARSED_LINES = r"""
WITH records AS (
    SELECT file_name, line,
        [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
         FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM touch_lines WHERE trim(line) != ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) > 1)
SELECT *, f[1] AS uid,
    CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?.*')
        THEN try_cast(
            f[2] || if(regexp_matches(f[2], '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
    END AS time,
    f[3] AS interaction, f[4] AS channel,
    CASE WHEN regexp_full_match(f[5], '[+-]?\d+') THEN try_cast(f[5] AS INT) END AS conversion
FROM records"""

CSV_INGEST = f"SELECT uid, time, interaction, channel, conversion FROM ({PARSED_LINES})"

CSV_REJECT_CAPTURE = f"""
SELECT file_name, line, concat_ws(',',
    if(len(f) < 5, 'missing_fields', NULL),
    if(len(f) > 5, 'extra_fields', NULL),
    if(f[2] IS NOT NULL AND time IS NULL, 'bad_time', NULL),
    if(f[5] IS NOT NULL AND conversion IS NULL, 'bad_conversion', NULL)) AS faults
FROM ({PARSED_LINES}) WHERE faults != ''"""

AD_SPEND_INSERT = """
SELECT campaign_id, total_spend_in_dollars, campaign_start_date,
    unnest(if(cardinality(channel_spend) > 0, map_keys(channel_spend), [NULL])) AS channel,
    unnest(map_values(channel_spend)) AS pct_spend
FROM ad_spend
UNION ALL
SELECT 'new_campaign', 10000, TIMESTAMPTZ '2018-07-31 00:00:00Z',
    unnest(['Social Feed', 'Photo Stories', 'Banner', 'Search Ads', 'Video']), 0.2"""

TOUCH_QUARANTINE = f"""
SELECT *, concat_ws(',',
    if(coalesce({strip_whitespace("uid")}, '') = '', 'no_uid', NULL),
    if(time IS NULL, 'no_time', NULL),
    if(coalesce({strip_whitespace("channel")}, '') = '', 'no_channel', NULL),
    if(channel LIKE '%>%' OR {strip_whitespace("channel")} IN ('Start', 'Conversion', 'Null'),
        'reserved_channel', NULL),
    if(conversion IN (0, 1), NULL, 'bad_flag')) AS faults
FROM touches WHERE faults != ''"""

CAMPAIGN_BUDGET_AUDIT = statement(
    SPEND_CTE,
    """funded AS (
        SELECT DISTINCT campaign_id, channel FROM spend WHERE pct_spend > 0 AND isfinite(pct_spend))
    """,
    """facts AS (
        SELECT campaign_id, 'budget' AS kind,
            (isfinite(total_spend_in_dollars) AND total_spend_in_dollars >= 0
                AND list_bool_and([(isfinite(v) AND v >= 0) IS TRUE
                                   FOR v IN map_values(channel_spend)])
                AND abs(list_sum(map_values(channel_spend)) - 1) <= 0.001 + 1e-13
            ) IS NOT TRUE AS bad,
            false AS early
        FROM ad_spend
        UNION ALL
        SELECT campaign_id, 'touch',
            channel IS NOT NULL AND NOT EXISTS (
                FROM funded f
                WHERE f.campaign_id IS NOT DISTINCT FROM t.campaign_id AND f.channel = t.channel),
            time < (SELECT min(campaign_start_date) FROM ad_spend a
                    WHERE a.campaign_id IS NOT DISTINCT FROM t.campaign_id)
        FROM log t
        UNION ALL
        SELECT campaign_id, 'funding',
            NOT EXISTS (
                FROM log t
                WHERE f.campaign_id IS NOT DISTINCT FROM t.campaign_id AND f.channel = t.channel),
            false
        FROM funded f)""",
    result="""
    SELECT campaign_id,
        count(*) FILTER (kind = 'budget') AS budget_rows,
        count(*) FILTER (kind = 'budget' AND bad) AS bad_budget_rows,
        count(*) FILTER (kind = 'touch') AS touches,
        count(*) FILTER (early) AS early_touches,
        count(*) FILTER (kind = 'touch' AND bad) AS unfunded_touches,
        count(*) FILTER (kind = 'funding' AND bad) AS idle_channels
    FROM facts GROUP BY campaign_id""",
)

CONVERSION_RECONCILIATION = statement(
    JOURNEYS_CTE,
    """statuses AS (
        SELECT j.uid, events,
            CASE WHEN events = 0 THEN 'never_converted' WHEN NOT converts THEN 'overwritten'
                WHEN events = 1 THEN 'converted_once' ELSE 'converted_repeatedly' END AS status
        FROM journeys j
        JOIN (SELECT uid, count(*) FILTER (conversion = 1) AS events FROM log GROUP BY uid) e
            ON j.uid IS NOT DISTINCT FROM e.uid)""",
    result="""
    SELECT status, sum(journey)::BIGINT AS journeys, sum(events)::BIGINT AS conversion_events,
        sum(1 - journey)::BIGINT AS purchases
    FROM (
        SELECT status, 1 AS journey, events FROM statuses
        UNION ALL
        SELECT coalesce(status, 'no_journey'), 0, 0
        FROM (SELECT DISTINCT purchase_id, uid FROM purchases) LEFT JOIN statuses USING (uid))
    GROUP BY status""",
)
