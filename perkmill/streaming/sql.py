"""DuckDB reference queries that tests use to verify the final results of the streaming jobs."""

from perkmill.cashback.sql import BUDGET_ROWS
from perkmill.marks.sql import EVENTS, FIRST_DELIVERY
from perkmill.venues.sql import PLACED_VENUES, USABLE_READINGS

MONTHLY_USAGE = f"""
SELECT cli_code, month_start, count(*) AS ledger_rows,
       coalesce(sum(cashback_amount) FILTER (in_general), 0) AS used_general,
       coalesce(sum(cashback_amount) FILTER (in_eco_a), 0) AS used_eco_a,
       coalesce(sum(cashback_amount) FILTER (in_eco_b), 0) AS used_eco_b,
       coalesce(sum(cashback_amount) FILTER (in_capped), 0) AS used_capped
FROM ({BUDGET_ROWS}) WHERE live AND tran_datetime IS NOT NULL GROUP BY ALL
"""

_CALLS = """
SELECT *, iin IS NOT NULL AND refer IS NULL AND is_reverse = 0 AS is_quote,
       iin IS NOT NULL AND refer IS NOT NULL AND is_reverse = 0 AS is_posting,
       iin IS NOT NULL AND refer IS NOT NULL AND is_reverse = 1 AS is_refund
FROM cashback_requests
"""

PARTNER_HOURS = f"""
SELECT date_trunc('hour', request_ts) AS hour_start, coalesce(company_name, '(none)')
       AS company_name,
       count(*) FILTER (is_quote) AS quotes, count(*) FILTER (is_posting) AS postings,
       count(*) FILTER (is_refund) AS refunds, count(*) - quotes - postings - refunds
           AS other_calls,
       coalesce(sum(amount) FILTER (is_posting), 0) AS posted_amount,
       coalesce(sum(amount) FILTER (is_refund), 0) AS refunded_amount
FROM ({_CALLS}) GROUP BY 1, 2
"""

SESSIONS = f"""
WITH spaced AS (
    SELECT *, request_ts - lag(request_ts) OVER (PARTITION BY iin ORDER BY request_ts) AS pause
    FROM ({_CALLS}) WHERE iin IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY iin ORDER BY request_ts) AS session_no
    FROM spaced
)
SELECT iin, min(request_ts) AS first_ts, max(request_ts) AS last_ts, count(*) AS calls,
       count(*) FILTER (is_quote) AS quotes, count(*) FILTER (is_posting) AS postings,
       count(*) FILTER (is_refund) AS refunds,
       coalesce(sum(amount) FILTER (is_posting), 0) AS posted_amount
FROM numbered GROUP BY iin, session_no
"""

ON_TIME_EVENTS = f"""
SELECT mark_uuid, page_id, dateaction, datatypechanged, entitytype, actiontype, entityid, studentiin
FROM ({EVENTS}) WHERE mark_uuid IS NOT NULL AND dateaction >= fetched_at::DATE - 2 {FIRST_DELIVERY}
"""

SETTLEMENT_MATCHES = """
SELECT trn_id, invitation_date, trn_date, trn_date IS NOT NULL AS settled
FROM (SELECT DISTINCT trn_id, invitation_date FROM referral_records
      WHERE kind = 'txn' AND loyalty_status = 1 AND trn_id IS NOT NULL
          AND invitation_date IS NOT NULL)
LEFT JOIN (SELECT DISTINCT merchant_id, trn_date FROM referral_records
           WHERE kind = 'settlement' AND rrn = 'REFERRAL' AND status = '11')
       ON merchant_id = trn_id
      AND trn_date BETWEEN invitation_date AND invitation_date + INTERVAL 7 DAY
"""

LATEST_VENUE_WEATHER = f"""
WITH latest AS (
    SELECT geohash, weather_date, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c
    FROM ({USABLE_READINGS}) GROUP BY geohash, weather_date
    QUALIFY weather_date = max(weather_date) OVER (PARTITION BY geohash)
)
SELECT * FROM (SELECT DISTINCT id, lat, lng, geohash FROM ({PLACED_VENUES}))
LEFT JOIN latest USING (geohash)
"""

CALL_SEQUENCE_NUMBERS = """
WITH judged AS (
    SELECT request_id, iin, request_ts,
           max(request_ts) OVER (PARTITION BY iin ORDER BY request_id)
               > request_ts + INTERVAL 2 MINUTES AS too_late
    FROM cashback_requests WHERE iin IS NOT NULL)
SELECT *, CASE WHEN NOT too_late THEN row_number() OVER (
              PARTITION BY iin, too_late ORDER BY request_ts, request_id) END AS place
FROM judged
"""
