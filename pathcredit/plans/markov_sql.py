"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.markov`."""

from pathcredit.plans.common_sql import CHAIN_CTE, REMOVALS_CTE, SHARES_CTE, statement

TRANSITION_ARRAY = statement(
    CHAIN_CTE,
    result="""
    SELECT uid, (step - 1) // 1000 + 1 AS part_no,
        first(start_state ORDER BY step) || ' > ' || string_agg(end_state, ' > ' ORDER BY step)
            AS path,
        list(start_state || ' > ' || end_state ORDER BY step) AS transitions
    FROM steps GROUP BY uid, part_no""",
)

STATE_TRANSITIONS = statement(
    CHAIN_CTE,
    result="SELECT uid, step, start_state || ' > ' || end_state AS transition, 1 AS cnt FROM steps",
)

TRANSITION_COUNTS = statement(
    CHAIN_CTE, result="SELECT start_state, end_state, total_transitions FROM matrix"
)

STATE_OUTFLOW = statement(
    CHAIN_CTE,
    result="SELECT start_state, count(*) AS total FROM steps GROUP BY start_state",
)

TRANSITION_MATRIX = statement(CHAIN_CTE, result="SELECT * EXCLUDE (g) FROM matrix")

TRANSITION_ROW_SUMS = statement(
    CHAIN_CTE,
    result="""
    SELECT start_state, sum(total_transitions)::BIGINT AS total_transitions,
        round(sum(transition_probability), 2) AS transition_probability_sum
    FROM matrix GROUP BY start_state""",
)

TRANSITION_PIVOT = statement(
    CHAIN_CTE,
    result="""
    SELECT start_state, end_states,
        [chances[list_position(next_stages, state)] FOR state IN end_states] AS probabilities
    FROM (
        SELECT *, (SELECT list(DISTINCT end_state ORDER BY end_state) FROM matrix) AS end_states
        FROM graph)""",
)

TRANSITION_GRAPH = statement(
    CHAIN_CTE,
    result="""
    SELECT start_state, next_stages, chances AS next_stage_transition_probabilities FROM graph""",
)

REMOVAL_GRAPH = statement(
    CHAIN_CTE,
    result="""
    SELECT channel AS removed_channel, start_state,
        [if(state = channel, 'Null', state) FOR state IN next_stages] AS next_stages,
        chances AS next_stage_transition_probabilities
    FROM graph JOIN chain_channels USING (g) WHERE start_state != channel""",
)

CONVERSION_PROBABILITY = statement(
    REMOVALS_CTE,
    result="SELECT removed AS removed_channel, chance AS conversion_probability FROM chances",
)

REMOVAL_EFFECTS = statement(
    REMOVALS_CTE, result="SELECT channel, cents / 100 AS removal_effect FROM effects"
)

MARKOV_ATTRIBUTION = statement(
    SHARES_CTE,
    result="SELECT * EXCLUDE (g) FROM shares WHERE attribution_model = 'markov_chain'",
)
