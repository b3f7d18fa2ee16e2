"""Reference DuckDB SQL for the client queries, used by the tests to compute expected results."""

LATEST_INDICATORS = """
SELECT * FROM loyalty_indicators
QUALIFY row_number() OVER (PARTITION BY iin ORDER BY report_date DESC) = 1
"""

TIER_INTERVALS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY iin ORDER BY report_date)
            - row_number() OVER (PARTITION BY iin, cli_code, loyalty_category ORDER BY report_date)
              AS run
    FROM (SELECT DISTINCT * FROM loyalty_indicators)
)
SELECT iin, min(report_date) AS valid_from,
       lead(min(report_date)) OVER (PARTITION BY iin ORDER BY min(report_date)) - 1 AS valid_to,
       cli_code, loyalty_category, count(*) AS snapshots
FROM numbered GROUP BY iin, cli_code, loyalty_category, run
"""

TIER_TRANSITIONS = """
WITH moves AS (
    SELECT report_date, coalesce(loyalty_category, '(none)') AS to_tier,
           coalesce(lag(to_tier) OVER (PARTITION BY iin ORDER BY report_date), '(new)') AS from_tier
    FROM (SELECT DISTINCT * FROM loyalty_indicators)
)
SELECT report_date, from_tier, to_tier, count(*) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY report_date, from_tier) AS share
FROM moves GROUP BY report_date, from_tier, to_tier
"""

CLIENTS_AT_PURCHASE = """
WITH candidates AS (
    SELECT DISTINCT request_id, c.id, c.dep_id, c.code
    FROM cashback_requests r
    JOIN client_records v ON v.kind = 'version' AND v.typefl = '1' AND v.taxcode = r.iin
                         AND r.tran_date::DATE BETWEEN v.fromdate AND v.todate
    JOIN client_records c ON c.kind = 'client' AND c.id = v.id AND c.dep_id = v.dep_id
)
SELECT request_id, count(id) OVER (PARTITION BY request_id) AS candidates, code AS cli_code,
       id AS client_id, dep_id
FROM cashback_requests LEFT JOIN candidates USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY code NULLS LAST, id, dep_id) = 1
"""

INVALID_HISTORIES = """
WITH versions AS (SELECT DISTINCT * FROM client_records WHERE kind = 'version'),
sound AS (SELECT * FROM versions WHERE fromdate <= todate),
pieces AS (
    SELECT *, lead(edge) OVER (PARTITION BY id, dep_id ORDER BY edge) - edge AS span
    FROM (SELECT DISTINCT id, dep_id, unnest([fromdate, todate + 1]) AS edge FROM sound)
), covered AS (
    SELECT *, (SELECT count(*) FROM sound v WHERE v.id = p.id AND v.dep_id = p.dep_id
                                              AND p.edge BETWEEN v.fromdate AND v.todate) AS cover
    FROM pieces p
), measured AS (
    SELECT id, dep_id, sum(span) FILTER (cover > 1) AS twice, sum(span) FILTER (cover = 0) AS never
    FROM covered GROUP BY ALL
)
SELECT * FROM (
    SELECT id, dep_id, count(*) AS versions,
           count(*) FILTER ((fromdate <= todate) IS NOT TRUE) AS broken,
           coalesce(twice, 0)::BIGINT AS overlap_days, coalesce(never, 0)::BIGINT AS gap_days,
           (id, dep_id) IN (SELECT (id, dep_id) FROM client_records WHERE kind = 'client')
               AS has_client_row
    FROM versions LEFT JOIN measured USING (id, dep_id) GROUP BY id, dep_id, twice, never
) WHERE broken + overlap_days + gap_days > 0 OR NOT has_client_row
"""

DUPLICATE_ACCOUNTS = """
SELECT iin, count(*) AS accounts, min(id) AS first_id,
       first(last_name || ' ' || first_name || ' ' || middle_name ORDER BY id) AS full_name,
       count(DISTINCT [lower(trim(coalesce(part, ''), ' '))
                       FOR part IN [last_name, first_name, middle_name]]) AS name_variants,
       (SELECT count(DISTINCT r.id) FROM partner_referrals r
        WHERE c.iin IN (r.agent_iin, r.referral_iin)) AS referrals
FROM app_customers c WHERE iin IS NOT NULL GROUP BY iin HAVING count(*) > 1
"""

KEY_VIOLATIONS = """
SELECT 'indicator_key' AS check_name, count(*) AS checked_rows,
       count(*) - count(iin || report_date) AS null_rows,
       count(iin || report_date) - count(DISTINCT iin || report_date) AS violations
FROM loyalty_indicators
UNION ALL
SELECT 'customer_iin', count(*), count(*) - count(iin), count(iin) - count(DISTINCT iin)
FROM app_customers
UNION ALL
SELECT 'referral_id', count(*), count(*) - count(id), count(id) - count(DISTINCT id)
FROM partner_referrals
UNION ALL
SELECT 'client_key', count(*), 0, count(*) - count(DISTINCT (id, dep_id))
FROM client_records WHERE kind = 'client'
UNION ALL
SELECT 'request_person', count(*), count(*) - count(iin),
       count(iin) FILTER (iin NOT IN (SELECT iin FROM loyalty_indicators))
FROM cashback_requests
UNION ALL
SELECT 'ledger_client', count(*), count(*) - count(cli_code),
       count(cli_code) FILTER (cli_code NOT IN
           (SELECT cli_code FROM loyalty_indicators WHERE cli_code IS NOT NULL))
FROM cashback_ledger
UNION ALL
SELECT 'indicator_tier', count(*), count(*) - count(loyalty_category),
       count(loyalty_category) FILTER (loyalty_category NOT IN
           (SELECT code FROM lookup_entries WHERE kind = 'tier'))
FROM loyalty_indicators
UNION ALL
SELECT 'reward_referral', count(*), count(*) - count(orig_id),
       count(orig_id) FILTER (orig_id NOT IN (SELECT id FROM partner_referrals))
FROM partner_rewards
"""
