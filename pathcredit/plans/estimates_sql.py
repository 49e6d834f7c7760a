"""DuckDB reference query for the only job in :mod:`pathcredit.plans.estimates` that is exact."""

HEAVY_USER_ESTIMATE = """
SELECT uid, count(*) AS estimated_touches,
    count(*) / (SELECT count(*) FROM touches) AS estimated_share
FROM touches GROUP BY uid HAVING 1000 * count(*) >= (SELECT count(*) FROM touches)"""
