"""Reference DuckDB SQL for the ledger queries, used by the tests to compute expected results."""

MONTH_SUMMARY = """
SELECT coalesce(strftime(tran_datetime, '%Y-%m'), 'undated') AS month_key, count(*) AS stored_rows,
       count(*) FILTER (row_status IS DISTINCT FROM 'D') AS live_rows,
       count(*) FILTER (is_return = 1) AS reversal_rows,
       coalesce(sum(cashback_amount) FILTER (row_status IS DISTINCT FROM 'D'), 0) AS net_cashback
FROM cashback_ledger GROUP BY 1
"""

_DATED_ROWS = """
SELECT *, date_trunc('month', tran_datetime)::DATE AS month_start FROM cashback_ledger
WHERE row_status IS DISTINCT FROM 'D' AND tran_datetime IS NOT NULL
"""

MONTHLY_STATEMENTS = f"""
WITH used AS (SELECT * FROM ({_DATED_ROWS}) WHERE cli_code IS NOT NULL), months AS (
    SELECT cli_code, unnest(generate_series(min(month_start), (SELECT max(month_start) FROM used),
                                            INTERVAL 1 MONTH))::DATE AS month_start
    FROM used GROUP BY cli_code
), flows AS (
    SELECT cli_code, month_start, count(*) FILTER (is_return = 0) AS purchases,
           coalesce(sum(amount) FILTER (is_return = 0), 0) AS spend,
           coalesce(sum(cashback_amount) FILTER (is_return = 0), 0) AS accrued,
           coalesce(sum(cashback_amount) FILTER (is_return = 1), 0) AS taken_back
    FROM months LEFT JOIN used USING (cli_code, month_start) GROUP BY ALL
)
SELECT *, sum(accrued + taken_back) OVER (PARTITION BY cli_code ORDER BY month_start)
       AS closing_balance
FROM flows
"""

PARTNER_ROLLUP = f"""
SELECT (3 - grouping(m) - grouping(c) - grouping(p))::INTEGER AS detail,
       coalesce(m, '(all)') AS month_key, coalesce(c, '(all)') AS channel_type,
       coalesce(p, '(all)') AS product_name,
       count(*) FILTER (is_return = 0) AS purchases, count(*) FILTER (is_return = 1) AS refunds,
       count(DISTINCT cli_code) AS clients,
       coalesce(sum(amount) FILTER (is_return = 0), 0) AS spend,
       coalesce(sum(amount) FILTER (is_return = 1), 0) AS refunded,
       coalesce(sum(cashback_amount), 0) AS net_cashback
FROM (SELECT *, strftime(month_start, '%Y-%m') AS m, coalesce(channel_type, '(none)') AS c,
             coalesce(product_name, '(none)') AS p FROM ({_DATED_ROWS}))
GROUP BY ROLLUP (m, c, p) HAVING count(*) > 0
"""

CAP_SAVINGS = f"""
SELECT strftime(month_start, '%Y-%m') AS month_key, coalesce(channel_type, '(none)')
       AS channel_type,
       count(*) AS purchases, count(*) FILTER (cashback_amount < due) AS capped_purchases,
       sum(due) AS advertised, sum(greatest(due - cashback_amount, 0)) AS withheld,
       sum(greatest(cashback_amount - due, 0)) AS above_rate
FROM (SELECT *, round(amount * cashback_percent * 0.01, 2) AS due FROM ({_DATED_ROWS}))
WHERE is_return = 0 AND due IS NOT NULL AND cashback_amount IS NOT NULL GROUP BY 1, 2
"""

TIER_COST = f"""
SELECT month_start, coalesce(loyalty_category, '(none)') AS tier, count(*) AS ledger_rows,
       count(DISTINCT l.cli_code) AS clients,
       coalesce(sum(amount) FILTER (is_return = 0), 0) AS spend,
       coalesce(sum(cashback_amount), 0) AS net_cashback
FROM ({_DATED_ROWS}) l
ASOF LEFT JOIN (SELECT * FROM loyalty_indicators
                QUALIFY row_number() OVER (PARTITION BY cli_code, report_date ORDER BY iin) = 1) i
  ON l.cli_code = i.cli_code AND l.tran_datetime::DATE > i.report_date
GROUP BY ALL
"""

SUSPECT_PURCHASES = """
SELECT * FROM (
    SELECT apt_trn_id, count(*) FILTER (is_return = 0) AS accruals,
           count(*) FILTER (is_return = 1) AS reversals, count(DISTINCT cli_code) AS clients,
           coalesce(sum(amount) FILTER (is_return = 0), 0) AS purchased,
           coalesce(sum(amount) FILTER (is_return = 1), 0) AS refunded,
           coalesce(sum(cashback_amount), 0) AS net_cashback,
           accruals > 1 AS double_accrual, reversals > 0 AND accruals = 0 AS orphan_reversal,
           reversals > 0 AND accruals > 0 AND refunded > purchased AS over_refunded,
           net_cashback < 0 AS overdrawn
    FROM cashback_ledger WHERE row_status IS DISTINCT FROM 'D' GROUP BY apt_trn_id
) WHERE double_accrual OR orphan_reversal OR over_refunded OR overdrawn
"""

REFERENCE_MONTHS = """
SELECT apt_trn_id, coalesce(strftime(tran_datetime, '%Y-%m'), 'undated') AS month_key,
       count(*) AS stored_rows,
       count(*) FILTER (is_return = 0 AND user_channel = 'SUPER_APP') AS originals,
       count(*) FILTER (is_return = 1) AS reversals
FROM cashback_ledger GROUP BY ALL
"""
