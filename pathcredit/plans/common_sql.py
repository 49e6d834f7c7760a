"""Shared CTEs and helpers for the DuckDB reference queries that define expected job results.

The queries favour readability over scalability: they collect whole journeys and join all pairs.
Each is a series of CTEs over ``log``, whose grouping key ``g`` identifies independent touch logs.
"""

TOUCH_ORDER_BY = "time NULLS FIRST, conversion NULLS FIRST, channel NULLS FIRST"
MICROS_PER_DAY = 86_400_000_000

TOUCHES = "SELECT 0 AS g, * FROM touches"
ALL_TOUCHES = f"{TOUCHES} UNION ALL SELECT 0, * EXCLUDE (batch_no) FROM touch_batches"


def statement(*ctes: str, result: str, log: str = TOUCHES) -> str:
    """Build a SQL statement from CTEs and a final ``result`` query."""
    return f"WITH RECURSIVE {', '.join([f'log AS ({log})', *ctes])}\n{result}"


def to_utc(expr: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x85\pZ]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def round_half_up(expr: str, scale: int = 2) -> str:
    """Return SQL that rounds a double's shortest decimal representation, ties away from zero."""
    rounded = f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"
    return f"CASE WHEN abs({expr}) < 1e17 THEN {rounded} ELSE {expr} END"


JOURNEYS_CTE = f"""
journeys AS (
    SELECT g, uid,
        coalesce(list(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL), []) AS channels,
        (list(conversion ORDER BY {TOUCH_ORDER_BY}) FILTER (conversion IS NOT NULL))[-1] AS outcome,
        outcome IS NOT DISTINCT FROM 1 AS converts,
        coalesce(array_to_string(channels, ' > '), '') AS route,
        'Start > ' || route || if(converts, ' > Conversion', ' > Null') AS path
    FROM log GROUP BY g, uid)"""

CHAIN_CTE = f"""{JOURNEYS_CTE},
visits AS (
    SELECT g, uid, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS step
    FROM (SELECT g, uid, string_split(path, '>') AS pieces FROM journeys)),
steps AS (
    SELECT g, uid, step, {strip_whitespace("piece")} AS start_state,
        lead({strip_whitespace("piece")}) OVER (PARTITION BY g, uid ORDER BY step) AS end_state
    FROM visits QUALIFY end_state IS NOT NULL),
matrix AS (
    SELECT g, start_state, end_state, count(*) AS total_transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY g, start_state) AS transition_probability
    FROM steps GROUP BY g, start_state, end_state),
graph AS MATERIALIZED (
    SELECT g, start_state, list(end_state ORDER BY end_state DESC) AS next_stages,
        list(transition_probability ORDER BY end_state DESC) AS chances
    FROM matrix GROUP BY ALL),
chain_channels AS (
    SELECT g, start_state AS channel FROM graph
    WHERE start_state NOT IN ('Start', 'Conversion', 'Null'))"""

# Depth-first search: each step visits the first unvisited successor or finishes the current state.
REMOVALS_CTE = f"""{CHAIN_CTE},
search(g, removed, trail, finished, worth) AS (
    SELECT g, channel, ['Start'], ['Conversion', 'Null', channel], [1, 0, 0]::DOUBLE[]
    FROM (FROM chain_channels UNION ALL SELECT DISTINCT g, NULL FROM graph)
    UNION ALL
    SELECT g, removed,
        if(fresh IS NULL, trail[:-2], trail || [fresh]),
        if(fresh IS NULL, finished || [trail[-1]], finished),
        if(fresh IS NULL, worth || [list_dot_product(chances, known)], worth)
    FROM (
        SELECT search.*, chances,
            [s FOR s IN next_stages IF NOT list_contains(trail || finished, s)][1] AS fresh,
            [coalesce(worth[list_position(finished, s)], 0) FOR s IN next_stages] AS known
        FROM search JOIN graph
            ON search.g IS NOT DISTINCT FROM graph.g AND start_state = trail[-1])),
chances AS (SELECT g, removed, worth[-1] AS chance FROM search WHERE len(trail) = 0),
effects AS (
    SELECT g, removed AS channel,
        (sign(lost) * floor(abs(lost) * 100 + 0.5 + 1e-7))::BIGINT AS cents
    FROM (
        SELECT *, 1 - chance / nullif(max(chance) FILTER (removed IS NULL) OVER (PARTITION BY g), 0)
            AS lost
        FROM chances)
    WHERE removed IS NOT NULL)"""

SINGLE_TOUCH_SHARES_CTE = """
end_shares AS (
    SELECT g, attribution_model, channel,
        ((200 * n + total) // (2 * total)) / 100 AS attribution_percent
    FROM (
        SELECT g, attribution_model, channel, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY g, attribution_model) AS total
        FROM (
            SELECT g, 'first_touch' AS attribution_model, channels[1] AS channel, converts
            FROM journeys
            UNION ALL SELECT g, 'last_touch', channels[-1], converts FROM journeys)
        WHERE converts GROUP BY g, attribution_model, channel))"""

SHARES_CTE = f"""{REMOVALS_CTE}, {SINGLE_TOUCH_SHARES_CTE},
shares AS (
    FROM end_shares
    UNION ALL
    SELECT g, 'markov_chain', channel,
        sign(cents * total) * ((200 * abs(cents) + abs(total)) // nullif(2 * abs(total), 0)) / 100
    FROM (SELECT *, sum(cents) OVER (PARTITION BY g) AS total FROM effects)),
credit AS (
    SELECT shares.*, {round_half_up("attribution_percent * n", 0)} AS conversions_attributed
    FROM shares JOIN (SELECT g, count(*) FILTER (converts) AS n FROM journeys GROUP BY g) AS sizes
        ON shares.g IS NOT DISTINCT FROM sizes.g)"""

SPEND_CTE = f"""
spend AS (
    SELECT campaign_id, channel, pct_spend,
        {round_half_up("total_spend_in_dollars * pct_spend")} AS dollar_spend
    FROM (
        SELECT *, unnest(map_keys(channel_spend)) AS channel,
            unnest(map_values(channel_spend)) AS pct_spend
        FROM ad_spend))"""

ELIGIBLE_TOUCHES_CTE = f"""
eligible AS (
    SELECT purchase_id, coalesce(revenue_in_dollars, 0) AS revenue, channel, campaign_id,
        count(*) OVER (PARTITION BY purchase_id) AS n,
        row_number() OVER (PARTITION BY purchase_id ORDER BY {TOUCH_ORDER_BY}, campaign_id NULLS FIRST)
            AS place
    FROM (SELECT DISTINCT * FROM purchases) AS p
    LEFT JOIN (FROM log WHERE channel IS NOT NULL) AS t ON p.uid = t.uid
        AND epoch_us(time) >= epoch_us(purchased_at) - 30 * {MICROS_PER_DAY} AND time <= purchased_at)"""
