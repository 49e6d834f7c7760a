"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.walks` that need no solver."""

from pathcredit.plans.common_sql import CHAIN_CTE, statement

CONVERSION_HORIZON = statement(
    CHAIN_CTE,
    """moves AS MATERIALIZED (
        SELECT start_state, end_state, transition_probability AS chance FROM matrix
        WHERE start_state NOT IN ('Conversion', 'Null')
        UNION ALL VALUES ('Conversion', 'Conversion', 1), ('Null', 'Null', 1))""",
    """walks(state, steps, place, mass) AS (
        SELECT start_state, 0, start_state, 1::DOUBLE FROM graph
        WHERE start_state NOT IN ('Conversion', 'Null')
        UNION ALL
        SELECT state, steps + 1, end_state, sum(mass * chance)
        FROM walks JOIN moves ON place = start_state WHERE steps < 20 GROUP BY ALL)""",
    result="""
    SELECT state, steps, sum(if(place = 'Conversion', mass, 0)) AS converted,
        sum(if(place = 'Null', mass, 0)) AS lost,
        sum(if(place IN ('Conversion', 'Null'), 0, mass)) AS undecided
    FROM walks WHERE steps > 0 GROUP BY ALL""",
)

MARKOV_ORDER_SELECTION = statement(
    CHAIN_CTE,
    """predictions AS (
        SELECT held_out, state, chain_order, history[:chain_order] AS context
        FROM (
            SELECT coalesce(uid[-1] IN ('d', 'e', 'f'), false) AS held_out, end_state AS state,
                [start_state, lag(start_state, 1, 'Start') OVER w,
                    lag(start_state, 2, 'Start') OVER w] AS history,
                unnest([0, 1, 2, 3]) AS chain_order
            FROM steps WINDOW w AS (PARTITION BY uid ORDER BY step)))""",
    """scored AS (
        SELECT *,
            (count(*) FILTER (NOT held_out) OVER (PARTITION BY context, state) + 0.1::DOUBLE)
            / (count(*) FILTER (NOT held_out) OVER (PARTITION BY context)
                + 0.1::DOUBLE * (SELECT count(DISTINCT end_state) FROM steps)) AS chance
        FROM predictions)""",
    result="""
    SELECT chain_order, count(DISTINCT context) FILTER (NOT held_out) AS contexts,
        count(*) FILTER (held_out) AS held_out_transitions,
        avg(-ln(chance)) FILTER (held_out) AS log_loss
    FROM (SELECT unnest([0, 1, 2, 3]) AS chain_order) LEFT JOIN scored USING (chain_order)
    GROUP BY chain_order""",
)
