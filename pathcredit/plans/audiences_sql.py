"""DuckDB reference queries for the jobs in :mod:`pathcredit.plans.audiences`."""

CAMPAIGN_SALES_LIFT = """
WITH reached AS (SELECT DISTINCT campaign_id, uid FROM touches WHERE conversion = 0),
people AS (
    SELECT uid, market, device, EXISTS (FROM reached r WHERE r.uid = v.uid) AS exposed,
        EXISTS (
            FROM purchases p
            WHERE p.uid = v.uid AND revenue_in_dollars > 0 AND NOT isnan(revenue_in_dollars)
        ) AS bought
    FROM visitors v
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY updated_at DESC, market DESC, device DESC) = 1),
matched AS (
    SELECT *, avg(bought::INT) FILTER (NOT exposed) OVER (PARTITION BY market, device) AS rate
    FROM people QUALIFY rate IS NOT NULL)
SELECT campaign_id, count(uid) AS users, count(rate) AS matched_users,
    count(*) FILTER (bought) AS buyers, coalesce(sum(rate), 0) AS expected_buyers,
    buyers - expected_buyers AS incremental_buyers, buyers / nullif(expected_buyers, 0) AS lift
FROM reached LEFT JOIN matched USING (uid) GROUP BY campaign_id"""

CAMPAIGN_AUDIENCE_OVERLAP = """
WITH members AS (
    SELECT campaign_id, uid, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT campaign_id, uid FROM touches WHERE conversion = 0 AND uid IS NOT NULL))
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
    a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
    count(*) / a.users AS share_of_a, count(*) / b.users AS share_of_b
FROM members a JOIN members b ON a.uid = b.uid AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5"""
