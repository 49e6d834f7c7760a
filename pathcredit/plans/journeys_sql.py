"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.journeys`."""

from pathcredit.plans.common_sql import (
    ALL_TOUCHES,
    TOUCH_ORDER_BY,
    JOURNEYS_CTE,
    TOUCHES,
    statement,
)

_RANKED_TOUCHES = """
    SELECT uid, channel, time, conversion,
        dense_rank() OVER (PARTITION BY uid ORDER BY time NULLS FIRST)::INT AS visit_order
    FROM log"""

_JOURNEY_TABLE = f"""
    SELECT j.uid, path, channels[1] AS first_interaction, channels[-1] AS last_interaction,
        outcome AS conversion, visiting_order
    FROM journeys j JOIN (
        SELECT uid, list(visit_order ORDER BY visit_order) AS visiting_order
        FROM ({_RANKED_TOUCHES}) GROUP BY uid) r ON j.uid IS NOT DISTINCT FROM r.uid"""

BEFORE_AND_AFTER = f"{TOUCHES} UNION ALL SELECT * REPLACE (1 AS g) FROM ({ALL_TOUCHES})"

TOUCH_ORDER = statement(result=_RANKED_TOUCHES)
USER_JOURNEYS = statement(JOURNEYS_CTE, result=_JOURNEY_TABLE)
JOURNEY_UPSERT = statement(JOURNEYS_CTE, result=_JOURNEY_TABLE, log=ALL_TOUCHES)

JOURNEY_PARTS = statement(
    f"""placed AS (
        SELECT *,
            (row_number() OVER (PARTITION BY uid ORDER BY {TOUCH_ORDER_BY}) + 999) // 1000 AS part_no
        FROM ({_RANKED_TOUCHES}))""",
    result=f"""
    SELECT uid, part_no, string_agg(channel, ' > ' ORDER BY {TOUCH_ORDER_BY}) AS route,
        first(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS first_interaction,
        last(channel ORDER BY {TOUCH_ORDER_BY}) FILTER (channel IS NOT NULL) AS last_interaction,
        last(conversion ORDER BY {TOUCH_ORDER_BY}) FILTER (conversion IS NOT NULL) AS conversion,
        list(visit_order ORDER BY visit_order) AS visiting_order
    FROM placed GROUP BY uid, part_no""",
)

TABLE_HISTORY = """
WITH arrivals AS (
    SELECT batch_no, row_number() OVER (PARTITION BY uid ORDER BY batch_no NULLS FIRST) = 1 AS new
    FROM (SELECT NULL AS batch_no, uid FROM touches UNION SELECT batch_no, uid FROM touch_batches)),
writes AS (
    SELECT 0 AS version, 'CREATE' AS operation, NULL::INT AS batch_no,
        count(*) AS rows_inserted, 0 AS rows_changed
    FROM arrivals WHERE arrivals.batch_no IS NULL
    UNION ALL SELECT 1, 'OPTIMIZE', NULL, 0, 0
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY batch_no), 'MERGE', batch_no,
        count(*) FILTER (new), count(*) FILTER (NOT new)
    FROM arrivals WHERE batch_no IS NOT NULL GROUP BY batch_no)
SELECT *, sum(rows_inserted) OVER (ORDER BY version)::BIGINT AS rows_total
FROM writes ORDER BY version DESC"""

WITHDRAWAL_AUDIT = """
WITH log AS (
    SELECT NULL::INT AS came, uid FROM touches UNION ALL SELECT batch_no, uid FROM touch_batches),
writes AS (
    SELECT row_number() OVER (ORDER BY withdrawn, batch_no NULLS FIRST) - 1 AS version, *
    FROM (
        SELECT NULL::INT AS batch_no, false AS withdrawn
        UNION SELECT batch_no, false FROM touch_batches
        UNION SELECT min(batch_no), true FROM touch_batches HAVING count(*) > 0)),
placed AS (
    SELECT version, came, uid, came IS NOT DISTINCT FROM batch_no AS moved,
        if(withdrawn, NOT moved, came IS NULL OR came <= batch_no) IS TRUE AS held,
        held != moved AS held_before
    FROM writes, log),
items AS (
    SELECT 'touch_log' AS table_name, version, moved, held, held_before FROM placed
    UNION ALL
    SELECT 'gold_user_journey', version, bool_or(moved), bool_or(held), bool_or(held_before)
    FROM placed GROUP BY version, uid)
SELECT table_name, version,
    if(version = 0, 'CREATE', if(withdrawn, 'WITHDRAW', adding)) AS operation, batch_no,
    count(*) FILTER (held AND NOT held_before) AS rows_inserted,
    count(*) FILTER (held AND held_before AND moved) AS rows_changed,
    count(*) FILTER (held_before AND NOT held) AS rows_deleted,
    count(*) FILTER (held) AS rows_total,
    ARRAY(
        SELECT DISTINCT came FROM placed
        WHERE placed.version = writes.version AND held AND came IS NOT NULL ORDER BY came)
        AS deliveries
FROM writes
CROSS JOIN (VALUES ('touch_log', 'APPEND'), ('gold_user_journey', 'MERGE')) AS t(table_name, adding)
LEFT JOIN items USING (table_name, version)
GROUP BY table_name, writes.version, withdrawn, adding, batch_no"""

JOURNEY_CHANGES = statement(
    JOURNEYS_CTE,
    """delivered AS (
        SELECT b.uid, count(*) AS new_touches, count(*) FILTER (time < latest) AS late_touches
        FROM touch_batches b LEFT JOIN (SELECT uid, max(time) AS latest FROM touches GROUP BY uid) t
            ON b.uid IS NOT DISTINCT FROM t.uid
        GROUP BY b.uid)""",
    log=BEFORE_AND_AFTER,
    result="""
    SELECT d.uid,
        CASE WHEN b.g IS NULL THEN 'inserted' WHEN a.converts AND NOT b.converts THEN 'gained'
            WHEN b.converts AND NOT a.converts THEN 'lost' ELSE 'extended' END AS change,
        new_touches, late_touches, b.channels[1] AS first_before, b.channels[-1] AS last_before,
        a.channels[1] AS first_after, a.channels[-1] AS last_after
    FROM delivered d
    JOIN (FROM journeys WHERE g = 1) a ON a.uid IS NOT DISTINCT FROM d.uid
    LEFT JOIN (FROM journeys WHERE g = 0) b ON b.uid IS NOT DISTINCT FROM d.uid""",
)
