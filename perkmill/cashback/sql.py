"""DuckDB SQL reference implementations of the cashback queries.

The tests compare Spark output against these queries. Sequential posting cannot be expressed this
way and is tested against a per-request reference model instead.
"""

SCREENED_REQUESTS = """
WITH parsed AS (
    SELECT *,
           NOT json_valid(param) AS malformed,
           CASE WHEN json_valid(param) THEN param ->> '$.MCC' END AS mcc_text,
           CASE WHEN json_valid(param) AND company_product = 'OGPO'
                THEN param ->> '$.CB_PERCENT' END AS override_text
    FROM cashback_requests
), judged AS (
    SELECT *, (malformed OR NOT regexp_full_match(override_text, '[+-]?[0-9]+')) IS TRUE AS rejected
    FROM parsed
)
SELECT request_id,
       CASE WHEN rejected THEN 'rejected'
            WHEN bank_product IN (SELECT code FROM lookup_entries WHERE kind = 'banned_product')
              OR mcc_text IN (SELECT code FROM lookup_entries WHERE kind = 'banned_mcc')
            THEN 'banned'
            WHEN iin IS NULL THEN 'ignored'
            WHEN refer IS NULL AND is_reverse = 0 THEN 'quote'
            WHEN refer IS NOT NULL AND is_reverse = 0 THEN 'post'
            WHEN refer IS NOT NULL AND is_reverse = 1 THEN 'reverse'
            ELSE 'ignored' END AS mode,
       coalesce(company_name NOT IN (SELECT code FROM lookup_entries WHERE kind = 'partner_rate'),
                false) AS unknown_partner,
       CASE WHEN NOT rejected THEN mcc_text END AS mcc,
       CASE WHEN NOT rejected THEN override_text::INTEGER END AS override_percent
FROM judged
"""

_TERMS = f"""
SELECT r.*, i.cli_code,
       CASE WHEN a.code IS NOT NULL THEN 'eco_a' WHEN b.code IS NOT NULL THEN 'eco_b' END AS card,
       coalesce(r.company_name = 'KAZH', false) AS capped,
       CASE card WHEN 'eco_a' THEN 'ARAL_SAQTA' WHEN 'eco_b' THEN 'TIGER_CARD'
            ELSE r.company_name END AS channel_type,
       (CASE WHEN card IS NOT NULL OR capped THEN 0
             ELSE i.guaranteed_percent + i.transaction_percent END)::DECIMAL(9,2) AS base_rate,
       coalesce(CASE WHEN card = 'eco_a' THEN a.rate WHEN card = 'eco_b' THEN b.rate
                     WHEN r.company_product = 'TOURS' THEN o.app_rate
                     ELSE coalesce(s.override_percent, o.rate) + o.app_rate END,
                0)::DECIMAL(9,2) AS partner_rate,
       (CASE WHEN r.company_product = 'TOURS' THEN o.rate ELSE 0 END)::DECIMAL(9,2) AS shown_rate,
       (CASE WHEN capped THEN 0 ELSE t.rate END)::DECIMAL(9,2) AS reduced_rate,
       CASE card WHEN 'eco_a' THEN a.trn_limit WHEN 'eco_b' THEN b.trn_limit
            ELSE coalesce(l.trn_limit, t.trn_limit) END AS trn_cap,
       CASE WHEN card = 'eco_a' THEN a.month_limit WHEN card = 'eco_b' THEN b.month_limit
            WHEN capped THEN l.month_limit ELSE t.month_limit END AS full_budget,
       (CASE WHEN capped THEN 0 ELSE t.reduced_limit END)::DECIMAL(19,2) AS reduced_budget
FROM cashback_requests r
JOIN ({SCREENED_REQUESTS}) s ON s.request_id = r.request_id AND s.mode IN ('quote', 'post')
LEFT JOIN (SELECT * FROM loyalty_indicators
           QUALIFY row_number() OVER (PARTITION BY iin ORDER BY report_date DESC) = 1) i
       ON i.iin = r.iin
LEFT JOIN lookup_entries t ON t.kind = 'tier' AND t.code = i.loyalty_category
LEFT JOIN lookup_entries a ON a.kind = 'eco_a' AND a.code = r.bank_product
LEFT JOIN lookup_entries b ON b.kind = 'eco_b' AND b.code = r.bank_product
LEFT JOIN lookup_entries o
       ON o.kind = 'partner_rate' AND o.code = r.company_name AND o.product_name = r.company_product
LEFT JOIN lookup_entries l
       ON l.kind = 'partner_limit' AND l.code = r.company_product
           AND l.code NOT IN ('TOURS', 'DRIVE')
"""

PURCHASE_TERMS = f"""
SELECT request_id, cli_code, channel_type, base_rate, partner_rate, shown_rate, reduced_rate,
       trn_cap, full_budget, reduced_budget
FROM ({_TERMS})
"""

BUDGET_ROWS = """
SELECT *, tran_datetime::DATE AS tran_day, date_trunc('month', tran_datetime)::DATE AS month_start,
       row_status IS DISTINCT FROM 'D' AS live,
       channel_type IS NOT NULL AND channel_type NOT IN
           (SELECT code FROM lookup_entries WHERE kind = 'excluded_channel') AS in_general,
       channel_type IN ('ECO_CARD', 'ARAL_SAQTA') AS in_eco_a,
       channel_type = 'TIGER_CARD' AS in_eco_b,
       channel_type = 'KAZH' AS in_capped
FROM cashback_ledger
WHERE cli_code IS NOT NULL
"""

_CAPPED_ENTRY = "FROM lookup_entries WHERE kind = 'partner_limit' AND code = 'KAZH'"

BUDGET_USAGE = f"""
SELECT cli_code,
       coalesce(sum(cashback_amount) FILTER (this_month AND in_general), 0) AS used_general,
       coalesce(sum(cashback_amount) FILTER (this_month AND in_eco_a), 0) AS used_eco_a,
       coalesce(sum(cashback_amount) FILTER (this_month AND in_eco_b), 0) AS used_eco_b,
       coalesce(sum(cashback_amount) FILTER (live AND in_capped AND tran_day = '2025-09-24'), 0)
           AS used_today,
       coalesce(sum(cashback_amount) FILTER (live AND in_capped), 0) AS used_lifetime,
       coalesce((SELECT trn_limit {_CAPPED_ENTRY}) - used_today, 0) AS remaining_today,
       coalesce((SELECT month_limit {_CAPPED_ENTRY}) - used_lifetime, 0) AS remaining_lifetime,
       CASE WHEN used_today = 1000 THEN 0 ELSE 1 END AS daily_gate
FROM (SELECT *, live AND month_start = '2025-09-01' AS this_month FROM ({BUDGET_ROWS}))
GROUP BY cli_code
"""

_PRICED_QUOTES = f"""
WITH quotes AS (
    SELECT q.*, trn_cap AS t, full_budget AS m,
           coalesce(CASE WHEN card = 'eco_a' THEN used_eco_a WHEN card = 'eco_b' THEN used_eco_b
                         WHEN capped THEN used_lifetime ELSE used_general END, 0) AS u,
           m + reduced_budget - u AS r,
           coalesce(remaining_today, (SELECT trn_limit {_CAPPED_ENTRY}), 0) AS d,
           coalesce(remaining_lifetime, (SELECT month_limit {_CAPPED_ENTRY}), 0) AS for_life,
           coalesce(used_general, 0) AS general,
           CASE WHEN capped THEN coalesce(daily_gate, 1) ELSE 1 END AS gate
    FROM ({_TERMS}) q LEFT JOIN ({BUDGET_USAGE}) USING (cli_code)
    WHERE refer IS NULL
), uncapped AS (
    SELECT *, gate * round(CASE WHEN u < m THEN amount * (base_rate + partner_rate) * 0.01
                                WHEN card IS NOT NULL THEN 0
                                WHEN r > 0 THEN amount * reduced_rate * 0.01
                                WHEN r <= 0 THEN 0 END, 2) AS pre
    FROM quotes
), ruled AS (
    SELECT *, CASE WHEN gate = 0 THEN 'gate'
                   WHEN capped AND d <= pre AND r >= 0 THEN 'day'
                   WHEN pre <= t AND pre <= r AND r > 0 THEN 'free'
                   WHEN pre > t AND t <= r THEN 'purchase'
                   WHEN t > r AND (pre >= t OR pre > 0) THEN 'budget' END AS binding
    FROM uncapped
)
SELECT request_id, cli_code,
       (CASE WHEN card IS NOT NULL THEN CASE WHEN pre + u <= m THEN least(pre, t) ELSE m - u END
             ELSE CASE binding WHEN 'day' THEN d WHEN 'free' THEN pre WHEN 'purchase' THEN t
                               WHEN 'budget' THEN r ELSE 0 END
        END)::DECIMAL(19,2) AS cashback_amount,
       (CASE WHEN u < m THEN base_rate + partner_rate + shown_rate WHEN r > 0 THEN reduced_rate
             WHEN r <= 0 THEN 0 END)::DECIMAL(19,2) AS cashback_percent,
       CASE WHEN binding = 'gate' THEN 'daily_limit' WHEN binding IS NOT NULL THEN 'quoted'
            WHEN r <= 0 THEN 'limit_reached' ELSE 'error' END AS status,
       (CASE WHEN r <= 0 THEN 0 WHEN capped THEN d ELSE general END)::DECIMAL(29,2) AS daily_avl,
       (CASE WHEN r <= 0 THEN 0 WHEN capped THEN for_life END)::DECIMAL(29,2) AS avl
FROM ruled
"""

QUOTES = f"SELECT request_id, cli_code, cashback_amount, cashback_percent FROM ({_PRICED_QUOTES})"

QUOTE_RESPONSES = f"""
WITH refusals AS (
    SELECT request_id, unnest([CASE WHEN unknown_partner THEN 'unknown_partner' END,
                               CASE WHEN mode = 'banned' THEN 'banned' END]) AS reason
    FROM cashback_requests JOIN ({SCREENED_REQUESTS}) USING (request_id)
    WHERE iin IS NOT NULL AND refer IS NULL AND is_reverse = 0 AND mode != 'rejected'
)
SELECT request_id, 'priced' AS reason, status, cashback_amount, cashback_percent, daily_avl, avl,
       json_object('cashbackAmount', cashback_amount::TEXT,
                   'cashbackPercent', cashback_percent::TEXT,
                   'comment', status, 'dailyAvlCashback', daily_avl::TEXT,
                   'avlCashback', avl::TEXT)::TEXT AS j
FROM ({_PRICED_QUOTES})
UNION ALL
SELECT request_id, reason, 'forbidden', 0, 0, NULL, NULL,
       json_object('cashbackAmount', '0.00', 'cashbackPercent', '0.00',
                   'comment', 'forbidden')::TEXT
FROM refusals WHERE reason IS NOT NULL
"""

MONTH_TOTALS = f"""
WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT *, date_trunc('month', tran_date)::DATE AS month_start,
           row_number() OVER (PARTITION BY cli_code, month_start ORDER BY request_ts, request_id)
               AS n
    FROM (SELECT * FROM ({_TERMS}) WHERE refer IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY refer ORDER BY request_ts, request_id) = 1)
    WHERE card IS NULL AND NOT capped AND amount > 0 AND tran_date IS NOT NULL
      AND cli_code || channel_type IS NOT NULL
      AND base_rate + shown_rate + reduced_rate + trn_cap + full_budget + reduced_budget IS NOT NULL
), running AS (
    SELECT cli_code, month_start, 0::BIGINT AS postings, 0::BIGINT AS full_rate_postings,
           0::DECIMAL(29,2) AS spend, 0::DECIMAL(29,2) AS cashback
    FROM purchases WHERE n = 1
    UNION ALL
    SELECT s.cli_code, s.month_start, n, full_rate_postings + (cashback < full_budget)::INTEGER,
           spend + amount,
           cashback + greatest(0, least(
               round(amount * 0.01 * CASE WHEN cashback < full_budget THEN base_rate + partner_rate
                                          ELSE reduced_rate END, 2),
               trn_cap, full_budget + reduced_budget - cashback))
    FROM running s
    JOIN purchases p ON p.cli_code = s.cli_code AND p.month_start = s.month_start
        AND n = postings + 1
)
SELECT * FROM running
QUALIFY row_number() OVER (PARTITION BY cli_code, month_start ORDER BY postings DESC) = 1
"""

_IS_BOOKING_REQUEST = (
    "r.iin IS NOT NULL AND r.refer IS NOT NULL AND r.is_reverse IN (0, 1)"
)

RETRY_FLAGS = f"""
SELECT request_id, count(l.apt_trn_id) AS stored_rows, max(l.tran_datetime) AS last_stored,
       coalesce(last_stored::DATE >= request_ts::DATE - 7, false) AS is_retry,
       row_number() OVER (PARTITION BY r.refer, is_reverse ORDER BY request_ts, request_id) - 1
           AS earlier_calls
FROM cashback_requests r
LEFT JOIN cashback_ledger l ON l.apt_trn_id = r.refer AND l.is_return = r.is_reverse
WHERE {_IS_BOOKING_REQUEST}
GROUP BY request_id, request_ts, r.refer, is_reverse
"""

MATCHING_LEDGER_ROWS = f"""
SELECT request_id, l.refer, tran_datetime, cli_code, channel_type, is_return, cashback_amount,
       cashback_percent
FROM cashback_requests r
JOIN cashback_ledger l ON l.refer = r.refer AND l.tran_datetime::DATE >= r.tran_date::DATE
WHERE {_IS_BOOKING_REQUEST}
"""

RUNNING_USAGE = f"""
SELECT cli_code, tran_datetime, apt_trn_id, is_return, channel_type, cashback_amount,
       coalesce(sum(cashback_amount) FILTER (in_general) OVER by_month, 0) AS general_before,
       coalesce(sum(cashback_amount) FILTER (in_eco_a) OVER by_month, 0) AS eco_a_before,
       coalesce(sum(cashback_amount) FILTER (in_eco_b) OVER by_month, 0) AS eco_b_before,
       coalesce(sum(cashback_amount) FILTER (in_capped) OVER by_day, 0) AS capped_day_before,
       coalesce(sum(cashback_amount) FILTER (in_capped) OVER ever, 0) AS capped_life_before
FROM ({BUDGET_ROWS})
WHERE live AND tran_datetime IS NOT NULL
WINDOW by_month AS (PARTITION BY cli_code, month_start ORDER BY epoch_us(tran_datetime)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_day AS (PARTITION BY cli_code, tran_day ORDER BY epoch_us(tran_datetime)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       ever AS (PARTITION BY cli_code ORDER BY epoch_us(tran_datetime)
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CAP_BREACHES = f"""
WITH counted AS (SELECT * FROM ({BUDGET_ROWS}) WHERE live), monthly_caps AS (
    SELECT cli_code, t.month_limit + t.reduced_limit AS allowed
    FROM loyalty_indicators LEFT JOIN lookup_entries t ON t.kind = 'tier'
        AND t.code = loyalty_category
    QUALIFY row_number() OVER (PARTITION BY cli_code ORDER BY report_date DESC, iin) = 1
), totals AS (
    SELECT 'general_month' AS cap, cli_code, strftime(tran_day, '%Y-%m') AS period_key,
           coalesce(sum(cashback_amount), 0) AS used, allowed
    FROM counted JOIN monthly_caps USING (cli_code) WHERE in_general
    GROUP BY cli_code, period_key, allowed
    UNION ALL
    SELECT 'capped_day', cli_code, tran_day::TEXT, coalesce(sum(cashback_amount), 0),
           (SELECT trn_limit {_CAPPED_ENTRY})
    FROM counted WHERE in_capped GROUP BY cli_code, tran_day
    UNION ALL
    SELECT 'capped_life', cli_code, 'all', coalesce(sum(cashback_amount), 0),
           (SELECT month_limit {_CAPPED_ENTRY})
    FROM counted WHERE in_capped GROUP BY cli_code
)
SELECT *, used - allowed AS excess FROM totals WHERE period_key IS NOT NULL AND used > allowed
"""
