"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.workflow`."""

from pathcredit.plans.attribution_sql import LOG_AFTER_EACH_BATCH
from pathcredit.plans.common_sql import (
    JOURNEYS_CTE,
    SHARES_CTE,
    SPEND_CTE,
    round_half_up,
    statement,
)
from pathcredit.plans.ingest_sql import AD_SPEND_INSERT, CSV_INGEST, PARSED_LINES
from pathcredit.plans.spend_sql import (
    POOLED_PLANS_CTE,
    MODEL_COMPARISON_PIVOT,
    build_spend_plan_ctes,
)

_EXPORTS = f"SELECT 0 AS g, * FROM ({CSV_INGEST})"
_FIRST_BATCH = "(SELECT min(batch_no) FROM touch_batches)"


def _cpa_expr(conversions: str) -> str:
    return round_half_up(f"dollar_spend / nullif({conversions}, 0)")


ATTRIBUTION_WORKFLOW = statement(
    POOLED_PLANS_CTE, log=_EXPORTS, result=MODEL_COMPARISON_PIVOT
)

NEW_CAMPAIGN_PLAN = statement(
    SHARES_CTE,
    f"""spend AS (
        SELECT campaign_id, channel, pct_spend,
            {round_half_up("total_spend_in_dollars * pct_spend")} AS dollar_spend
        FROM ({AD_SPEND_INSERT}) WHERE channel IS NOT NULL)""",
    """earned AS (
        SELECT channel,
            max(conversions_attributed) FILTER (attribution_model = 'first_touch') AS opened,
            max(conversions_attributed) FILTER (attribution_model = 'last_touch') AS closed,
            max(conversions_attributed) FILTER (attribution_model = 'markov_chain') AS carried,
            max(attribution_percent) FILTER (attribution_model = 'markov_chain') AS markov_share
        FROM credit GROUP BY channel)""",
    log=_EXPORTS,
    result=f"""
    SELECT spend.*, {_cpa_expr("opened")} AS first_touch_cpa, {_cpa_expr("closed")} AS last_touch_cpa,
        {_cpa_expr("carried")} AS markov_chain_cpa, markov_share / nullif(pct_spend, 0) AS roas,
        {round_half_up("roas * dollar_spend")} AS proposed_dollar_spend
    FROM spend LEFT JOIN earned USING (channel)""",
)

SPEND_REPORT_REFRESH = statement(
    SHARES_CTE,
    SPEND_CTE,
    """merged AS (
        SELECT batch_no, attribution_model, channel, any_value(converting) AS n,
            last(attribution_percent ORDER BY g NULLS FIRST) AS latest,
            max(g) IS DISTINCT FROM batch_no AS stale
        FROM (
            SELECT g AS batch_no, count(*) FILTER (converts) AS converting
            FROM journeys WHERE g IS NOT NULL GROUP BY g)
        JOIN shares ON g IS NULL OR g <= batch_no
        GROUP BY batch_no, attribution_model, channel)""",
    log=LOG_AFTER_EACH_BATCH,
    result=f"""
    SELECT batch_no, campaign_id, channel, dollar_spend, attribution_model,
        {round_half_up("latest * n", 0)} AS conversions_attributed,
        {_cpa_expr("conversions_attributed")} AS cpa_in_dollars,
        if(attribution_model = 'markov_chain',
            {round_half_up("latest / nullif(pct_spend, 0) * dollar_spend")}, NULL)
            AS proposed_dollar_spend,
        stale
    FROM spend JOIN merged USING (channel)""",
)

_DEALT = """(
    SELECT file_name, ((row_number() OVER (ORDER BY file_name) - 1) % 3 + 1)::INT AS turn
    FROM (SELECT DISTINCT file_name FROM touch_lines))"""

CSV_EXPORT_REFRESH = statement(
    SHARES_CTE,
    SPEND_CTE,
    f"""merged AS (
        SELECT turn AS delivery_no, attribution_model, channel,
            last(attribution_percent ORDER BY g) AS latest,
            (SELECT count(*) FROM journeys WHERE converts AND journeys.g = turn) AS n
        FROM (SELECT DISTINCT turn FROM {_DEALT}) JOIN shares ON g <= turn
        GROUP BY turn, attribution_model, channel)""",
    f"""earned AS (SELECT *, {round_half_up("latest * n", 0)} AS conversions FROM merged)""",
    log=f"""
    SELECT g, uid, time, channel, conversion FROM ({PARSED_LINES}) JOIN {_DEALT} USING (file_name)
    JOIN (SELECT DISTINCT turn AS g FROM {_DEALT}) ON turn <= g""",
    result=f"""
    SELECT delivery_no, attribution_model, channel, latest AS attribution_percent,
        conversions AS conversions_attributed, avg({_cpa_expr("conversions")}) AS mean_cpa,
        (SELECT count(*) FROM log WHERE g = delivery_no) AS touches,
        (SELECT count(*) FROM journeys WHERE g = delivery_no) AS journeys
    FROM earned LEFT JOIN spend USING (channel)
    GROUP BY delivery_no, attribution_model, channel, latest, conversions""",
)

_IS_LAST = "g IS NOT DISTINCT FROM (SELECT max(batch_no) FROM touch_batches)"
_REFRESHED = f"""{SHARES_CTE},
refreshed AS (
    SELECT *, {round_half_up("attribution_percent * n", 0)} AS conversions_attributed
    FROM (
        SELECT attribution_model, channel,
            last(attribution_percent ORDER BY g NULLS FIRST) AS attribution_percent,
            (SELECT count(*) FROM journeys WHERE converts AND {_IS_LAST}) AS n
        FROM shares WHERE attribution_model != 'markov_chain' OR {_IS_LAST}
        GROUP BY attribution_model, channel))"""

STORED_MODEL_REPORT = statement(
    build_spend_plan_ctes(steps=_REFRESHED, credit="refreshed"),
    f"""fitted AS (
        SELECT channel, sum(total_transitions)::BIGINT AS total_transitions,
            any_value(cents) / 100 AS removal_effect
        FROM (FROM effects WHERE {_IS_LAST}) JOIN (FROM matrix WHERE {_IS_LAST})
            ON start_state = channel
        GROUP BY channel)""",
    log=LOG_AFTER_EACH_BATCH,
    result=f"""
    SELECT channel, total_transitions, removal_effect, sides.* EXCLUDE (channel)
    FROM ({MODEL_COMPARISON_PIVOT}) AS sides LEFT JOIN fitted USING (channel)""",
)

DELIVERY_ROLLBACK = statement(
    JOURNEYS_CTE,
    f"""removed AS (
        SELECT uid, count(*) AS removed_touches
        FROM touch_batches WHERE batch_no = {_FIRST_BATCH} GROUP BY uid)""",
    log=f"""
    SELECT 0 AS g, * FROM touches
    UNION ALL SELECT 0, * EXCLUDE (batch_no) FROM touch_batches WHERE batch_no > {_FIRST_BATCH}""",
    result="""
    SELECT r.uid, if(g IS NULL, 'deleted', 'rebuilt') AS action, removed_touches,
        (SELECT count(*) FROM log WHERE log.uid IS NOT DISTINCT FROM r.uid) AS remaining_touches,
        channels[1] AS first_interaction, channels[-1] AS last_interaction, outcome AS conversion
    FROM removed r LEFT JOIN journeys j ON r.uid IS NOT DISTINCT FROM j.uid""",
)
