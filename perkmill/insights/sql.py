"""Reference DuckDB SQL that the tests use to verify the exact insight queries."""

from perkmill.marks.sql import PAYOUTS

HEAVY_HITTERS = """
SELECT channel_type, cli_code, count(*) AS purchases,
       sum(count(*)) OVER (PARTITION BY channel_type)::BIGINT AS channel_purchases
FROM cashback_ledger
WHERE row_status IS DISTINCT FROM 'D' AND is_return = 0 AND channel_type || cli_code IS NOT NULL
GROUP BY channel_type, cli_code QUALIFY purchases * 50 >= channel_purchases
"""

QUOTE_CONVERSION = """
WITH calls AS (
    SELECT * FROM cashback_requests
    WHERE is_reverse = 0 AND iin || company_name || company_product IS NOT NULL
), postings AS (
    SELECT * FROM calls WHERE refer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY refer ORDER BY request_ts, request_id) = 1
), waits AS (
    SELECT request_ts::DATE AS quote_date, company_name,
           (SELECT min(epoch_us(p.request_ts)) FROM postings p
            WHERE p.iin = q.iin AND p.company_name = q.company_name
              AND p.company_product = q.company_product
              AND p.request_ts BETWEEN q.request_ts AND q.request_ts + INTERVAL 30 MINUTE)
           - epoch_us(request_ts) AS wait
    FROM calls q WHERE refer IS NULL
)
SELECT quote_date, company_name, count(*) AS quotes, count(wait) AS converted,
       avg(wait) / 1e6 AS mean_wait_seconds
FROM waits GROUP BY ALL
"""

EARNINGS_PER_PERSON = f"""
WITH earned AS (
    SELECT iin, 'cashback' AS programme, cashback_amount::DECIMAL(32,3) AS amount
    FROM cashback_ledger
    JOIN (SELECT cli_code, first(iin ORDER BY report_date DESC, iin) AS iin
          FROM loyalty_indicators GROUP BY cli_code) USING (cli_code)
    WHERE row_status IS DISTINCT FROM 'D'
    UNION ALL
    SELECT iin, 'referral', referral_cashback
    FROM (SELECT DISTINCT * FROM referral_records WHERE kind = 'txn' AND loyalty_status = 1)
    JOIN app_customers ON id = cust_id
    UNION ALL
    SELECT iin, 'partner', cashback_amount
    FROM partner_rewards JOIN app_customers ON id = customer_id WHERE loyalty_status = 1
    UNION ALL
    SELECT studentiin, 'marks', cashback_sum * (1 - 2 * is_return) FROM ({PAYOUTS})
)
SELECT iin, coalesce(sum(amount) FILTER (programme = 'cashback'), 0) AS cashback,
       coalesce(sum(amount) FILTER (programme = 'referral'), 0) AS referral,
       coalesce(sum(amount) FILTER (programme = 'partner'), 0) AS partner_referral,
       coalesce(sum(amount) FILTER (programme = 'marks'), 0) AS marks,
       coalesce(sum(amount), 0) AS total
FROM earned WHERE iin IS NOT NULL GROUP BY iin
"""
