"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.spend`."""

from pathcredit.plans.attribution_sql import CAMPAIGN_LOGS
from pathcredit.plans.common_sql import (
    ELIGIBLE_TOUCHES_CTE,
    SHARES_CTE,
    SPEND_CTE,
    round_half_up,
    statement,
)
from pathcredit.plans.ingest_sql import AD_SPEND_INSERT


def build_spend_plan_ctes(
    join_condition: str = "true", steps: str = SHARES_CTE, credit: str = "credit"
) -> str:
    """Build the spend plan CTEs; ``credit`` names the attribution CTE defined in ``steps``."""
    return f"""{steps}, {SPEND_CTE},
    compared AS (FROM {credit}),
    matched AS (FROM spend JOIN compared USING (channel) WHERE {join_condition}),
    costs AS (
        SELECT campaign_id, channel, dollar_spend, attribution_model, conversions_attributed,
            {round_half_up("dollar_spend / nullif(conversions_attributed, 0)")} AS cpa_in_dollars
        FROM matched),
    proposals AS (
        SELECT campaign_id, channel, pct_spend, attribution_percent,
            attribution_percent / nullif(pct_spend, 0) AS roas, dollar_spend,
            {round_half_up("roas * dollar_spend")} AS proposed_dollar_spend
        FROM matched WHERE attribution_model = 'markov_chain'),
    budgets AS (
        SELECT campaign_id, channel, 'current_spending' AS spending, dollar_spend AS budget
        FROM spend
        UNION
        SELECT campaign_id, channel, 'proposed_spending', proposed_dollar_spend FROM proposals)
    """


POOLED_PLANS_CTE = build_spend_plan_ctes()
_CAMPAIGN_PLANS_CTE = build_spend_plan_ctes("g = campaign_id")

MODEL_COMPARISON_PIVOT = """
    PIVOT (
        SELECT channel, attribution_model AS series, attribution_percent AS value FROM compared
        UNION ALL SELECT channel, attribution_model || '_conversions', conversions_attributed
        FROM compared
        UNION ALL SELECT channel, attribution_model || '_cpa', cpa_in_dollars FROM costs
        UNION ALL SELECT channel, spending, budget FROM budgets)
    ON series IN (
        first_touch, last_touch, markov_chain,
        first_touch_conversions, last_touch_conversions, markov_chain_conversions,
        first_touch_cpa, last_touch_cpa, markov_chain_cpa, current_spending, proposed_spending)
    USING avg(value) GROUP BY channel"""

SPEND_BY_CHANNEL = statement(SPEND_CTE, result="SELECT * FROM spend")
COST_PER_ACQUISITION = statement(POOLED_PLANS_CTE, result="SELECT * FROM costs")
SPEND_OPTIMIZATION = statement(POOLED_PLANS_CTE, result="SELECT * FROM proposals")
BUDGET_COMPARISON = statement(POOLED_PLANS_CTE, result="SELECT * FROM budgets")
MODEL_COMPARISON = statement(POOLED_PLANS_CTE, result=MODEL_COMPARISON_PIVOT)

CAMPAIGN_APPEND = statement(
    SHARES_CTE,
    f"""spend AS (
        SELECT request_id, campaign_id, campaign_start_date, channel, pct_spend,
            {round_half_up("total_spend_in_dollars * pct_spend")} AS dollar_spend
        FROM (
            SELECT NULL AS request_id, * FROM ({AD_SPEND_INSERT}) WHERE channel IS NOT NULL
            UNION ALL
            SELECT request_id, 'second_campaign', 5000, TIMESTAMPTZ '2025-04-28 00:00:00Z',
                unnest(['Email', 'Smart TV']), 0.5
            FROM (VALUES ('r1'), ('r2')) AS requests(request_id)))""",
    result=f"""
    SELECT spend.*,
        {round_half_up("attribution_percent / nullif(pct_spend, 0) * dollar_spend")}
            AS proposed_dollar_spend
    FROM spend LEFT JOIN (FROM shares WHERE attribution_model = 'markov_chain') USING (channel)""",
)

CAMPAIGN_COST_PER_ACQUISITION = statement(
    _CAMPAIGN_PLANS_CTE, log=CAMPAIGN_LOGS, result="SELECT * FROM costs"
)
CAMPAIGN_SPEND_OPTIMIZATION = statement(
    _CAMPAIGN_PLANS_CTE, log=CAMPAIGN_LOGS, result="SELECT * FROM proposals"
)

PORTFOLIO_SPEND_PLAN = statement(
    SHARES_CTE,
    SPEND_CTE,
    result="""
    SELECT channel,
        CASE WHEN g IS NULL THEN 'funded_only' WHEN n IS NULL THEN 'credited_only' ELSE 'both' END
            AS status,
        coalesce(dollars, 0) AS dollar_spend, attribution_percent,
        coalesce(dollars, 0) / nullif(conversions_attributed, 0) AS cpa_in_dollars,
        attribution_percent * coalesce(sum(dollars) OVER (), 0) AS proposed_dollar_spend
    FROM (SELECT channel, count(*) AS n, sum(dollar_spend) AS dollars FROM spend GROUP BY channel)
    FULL JOIN (FROM credit WHERE attribution_model = 'markov_chain') USING (channel)""",
)

CAMPAIGN_REVENUE_RETURN = statement(
    SPEND_CTE,
    ELIGIBLE_TOUCHES_CTE,
    f"""totals AS (
        SELECT campaign_id, channel, sum(purchase)::BIGINT AS purchases,
            {round_half_up("sum(revenue)")} AS revenue_in_dollars,
            {round_half_up("sum(dollars)")} AS dollar_spend
        FROM (
            SELECT campaign_id, channel, 1 AS purchase, revenue, 0 AS dollars
            FROM eligible WHERE place = n
            UNION ALL SELECT campaign_id, channel, 0, 0, coalesce(dollar_spend, 0) FROM spend)
        GROUP BY campaign_id, channel)""",
    result="""
    SELECT *, if(dollar_spend > 0, revenue_in_dollars / dollar_spend, NULL) AS revenue_per_dollar
    FROM totals""",
)
