"""DuckDB reference SQL that the tests use to verify the referral queries."""

from perkmill.clients.sql import LATEST_INDICATORS

_RECORD_CTES = """
links AS (SELECT DISTINCT *, customer_id_hi AS inviter, customer_id AS invitee
          FROM referral_records WHERE kind = 'link' AND NOT is_error),
txns AS (SELECT DISTINCT * FROM referral_records WHERE kind = 'txn'),
payouts AS (SELECT DISTINCT * FROM referral_records
            WHERE kind = 'settlement' AND rrn = 'REFERRAL' AND status = '11')
"""

_REFERRAL_SIDES = """
SELECT DISTINCT id AS orig_id, delivery, unnest(['agent', 'referred']) AS side,
       unnest([agent_iin, referral_iin]) AS iin, unnest([referral_iin, agent_iin]) AS other_iin
FROM partner_referrals WHERE partner_type = 'arbuz_remote'
"""

_VALID_VERSIONS = """
SELECT * FROM client_records
WHERE kind = 'version' AND typefl = '1' AND DATE '2025-10-18' BETWEEN fromdate AND todate
"""

_REWARD_CHANGES = f"""
WITH earned AS (
    SELECT orig_id, own.id AS customer_id, c.code AS cli_code,
           other.last_name || ' ' || other.first_name || ' ' || other.middle_name AS referal_name,
           CASE side WHEN 'agent' THEN 'arbuz_agent_cashback' ELSE 'arbuz_first_cashback' END
               AS event_type_name,
           (CASE WHEN delivery IS NULL THEN 2 WHEN delivery THEN 3 ELSE 0 END)::SMALLINT AS status
    FROM ({_REFERRAL_SIDES}) s
    JOIN app_customers own ON own.iin = s.iin
    JOIN app_customers other ON other.iin = s.other_iin
    JOIN ({_VALID_VERSIONS}) v ON v.taxcode = s.iin
    JOIN client_records c ON c.kind = 'client' AND c.id = v.id AND c.dep_id = v.dep_id
    QUALIFY row_number() OVER (PARTITION BY orig_id, own.id
                               ORDER BY event_type_name, cli_code, referal_name) = 1
)
SELECT orig_id, customer_id, e.cli_code, e.referal_name, e.status, t.trn_id,
       t.loyalty_status AS old_status, t.cli_code AS old_cli_code,
       coalesce(t.event_type_name, e.event_type_name) AS event_type_name,
       coalesce(t.cashback_amount, 2000) AS cashback_amount
FROM earned e LEFT JOIN partner_rewards t USING (orig_id, customer_id)
WHERE CASE WHEN t.loyalty_status IN (1, 4) THEN 3 ELSE t.loyalty_status END IS DISTINCT
    FROM e.status
"""

MERGED_REWARDS = f"""
WITH changes AS ({_REWARD_CHANGES})
SELECT orig_id, customer_id, trn_id, change_date, cli_code, referal_name, event_type_name,
       cashback_amount, loyalty_status
FROM partner_rewards ANTI JOIN changes USING (trn_id)
UNION ALL
SELECT orig_id, customer_id,
       coalesce(trn_id, md5(json_object('orig_id', orig_id, 'customer_id',
           customer_id))::UUID::TEXT),
       TIMESTAMP '2025-10-18', cli_code, referal_name, event_type_name, cashback_amount, status
FROM changes
"""

PENDING_CHANGES = f"""
SELECT orig_id, customer_id, CASE WHEN trn_id IS NULL THEN 'insert' ELSE 'update' END
       AS change_kind,
       old_status, status AS new_status, old_cli_code, cli_code AS new_cli_code, cashback_amount,
       coalesce(old_status IN (1, 4), false) AS undoes_payment
FROM ({_REWARD_CHANGES})
"""

UNREWARDED_SIDES = f"""
WITH versions AS ({_VALID_VERSIONS})
SELECT * FROM (
    SELECT orig_id, side, iin, CASE
        WHEN NOT EXISTS (FROM app_customers c WHERE c.iin = s.iin) THEN 'no_own_account'
        WHEN NOT EXISTS (FROM app_customers c WHERE c.iin = s.other_iin) THEN 'no_other_account'
        WHEN NOT EXISTS (FROM versions v WHERE v.taxcode = s.iin) THEN 'no_client_version'
        WHEN NOT EXISTS (FROM versions v JOIN client_records c USING (id, dep_id)
                         WHERE v.taxcode = s.iin AND c.kind = 'client') THEN 'no_client_row'
    END AS reason
    FROM ({_REFERRAL_SIDES}) s
) WHERE reason IS NOT NULL
"""

REWARD_HISTORY = f"""
WITH {_RECORD_CTES}, types AS (SELECT * FROM lookup_entries WHERE kind = 'referral_type')
SELECT t.cust_id AS customer_id_hi, t.cust_id_2 AS customer_id, t.refer_type,
       coalesce(p.trn_date, t.invitation_date) AS created_at, t.referral_cashback, t.loyalty_status,
       coalesce(l.trn_id, t.trn_id) AS trn_id, p.etn_count, p.pan_number,
       if(t.refer_type = 'friend_etn_activation', l.fio_agent, t.fio) AS fio, 'REFERRAL' AS ref_type
FROM txns t
LEFT JOIN links l ON l.invitee = if(t.refer_type = 'friends_invitation', t.cust_id_2, t.cust_id)
     AND (t.refer_type = 'friend_etn_activation'
          OR (t.refer_type = 'friends_invitation' AND l.inviter = t.cust_id))
LEFT JOIN payouts p ON p.merchant_id = t.trn_id
WHERE t.loyalty_status = 1
UNION
SELECT owed.to_id, owed.other_id, types.code, created_at, types.referral_cashback, 3, trn_id, NULL,
       NULL, owed.other_name, 'REFERRAL'
FROM links,
LATERAL (VALUES ('friends_invitation', is_cashback_f_invite, inviter, invitee, fio_referral),
                ('friend_etn_activation', is_cashback_f_activate_etn, invitee, inviter, fio_agent))
    AS owed (code, rewarded, to_id, other_id, other_name)
LEFT JOIN types ON types.code = owed.code
WHERE NOT owed.rewarded
UNION
SELECT r.customer_id, r.customer_id, r.loyalty_status::TEXT, change_date, cashback_amount,
       r.loyalty_status, r.trn_id, etn_count, pan_number, left(referal_name, 200), 'ARBUZ'
FROM partner_rewards r LEFT JOIN payouts p ON p.merchant_id = r.trn_id
"""

STATEMENTS_BEFORE_AFTER_MERGE = f"""
WITH shown AS (
    SELECT 'before' AS phase, * FROM ({REWARD_HISTORY})
    UNION ALL
    SELECT 'after', * FROM ({REWARD_HISTORY.replace("partner_rewards", f"({MERGED_REWARDS})")}))
SELECT phase, customer_id_hi, ref_type, count(*) AS entries,
       coalesce(sum(referral_cashback) FILTER (loyalty_status = 1), 0)::DECIMAL(32,3) AS paid,
       coalesce(sum(referral_cashback) FILTER (loyalty_status = 2), 0)::DECIMAL(32,3) AS waiting,
       coalesce(sum(referral_cashback) FILTER (loyalty_status = 3), 0)::DECIMAL(32,3) AS payable,
       max(created_at) AS latest
FROM shown WHERE customer_id_hi IS NOT NULL GROUP BY ALL
"""

AMOUNTS_DUE = f"""
WITH {_RECORD_CTES}, owed AS (
    SELECT inviter AS customer_id, 'friends_invitation' AS sort, NULL AS amount, created_at
    FROM links WHERE NOT is_cashback_f_invite
    UNION ALL
    SELECT invitee, 'friend_etn_activation', NULL, created_at
    FROM links WHERE NOT is_cashback_f_activate_etn
    UNION ALL
    SELECT customer_id, NULL, cashback_amount, change_date FROM partner_rewards
           WHERE loyalty_status = 3
)
SELECT customer_id, count(*) FILTER (sort = 'friends_invitation') AS invitations_due,
       count(*) FILTER (sort = 'friend_etn_activation') AS activations_due,
       count(*) FILTER (sort IS NULL) AS partner_due,
       coalesce(sum(coalesce(amount, referral_cashback)), 0) AS amount_due, min(created_at)
           AS oldest
FROM owed LEFT JOIN lookup_entries ON kind = 'referral_type' AND code = sort
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RECONCILIATION = f"""
WITH {_RECORD_CTES}, booked AS (
    SELECT trn_id, count(*) AS n, count(*) FILTER (loyalty_status = 1) AS paid, sum(amount)
           AS amount
    FROM (SELECT trn_id, loyalty_status, referral_cashback AS amount FROM txns
          UNION ALL SELECT trn_id, loyalty_status, cashback_amount FROM partner_rewards)
    GROUP BY trn_id
), settled AS (SELECT merchant_id AS trn_id, count(*) AS n, sum(etn_count) AS etn FROM payouts
    GROUP BY 1)
SELECT trn_id, coalesce(booked.n, 0) AS rewards, coalesce(paid, 0) AS paid_rewards,
       coalesce(settled.n, 0) AS payouts, coalesce(amount, 0) AS reward_amount,
       coalesce(etn, 0) AS etn_total,
       CASE WHEN booked.n IS NULL THEN 'stray_payout' WHEN settled.n > 1 THEN 'double_payout'
            WHEN paid > 0 AND settled.n IS NULL THEN 'missing_payout'
            WHEN paid = 0 AND settled.n = 1 THEN 'unbooked_payout'
            WHEN settled.n = 1 THEN 'matched' ELSE 'not_due' END AS verdict
FROM booked FULL JOIN settled USING (trn_id) WHERE trn_id IS NOT NULL
"""

WEEKLY_FUNNEL = f"""
WITH {_RECORD_CTES}, invitations AS (
    SELECT min(l.created_at) AS invited_at, bool_or(l.is_cashback_f_activate_etn) AS active,
           count(t.kind) > 0 AS has_reward, count(p.kind) > 0 AS has_payout, min(p.trn_date)
               AS paid_at
    FROM links l
    LEFT JOIN txns t ON t.refer_type = 'friends_invitation' AND t.loyalty_status = 1
                    AND t.cust_id = inviter AND t.cust_id_2 = invitee
    LEFT JOIN payouts p ON p.merchant_id = t.trn_id
    WHERE inviter IS NOT NULL AND invitee IS NOT NULL AND l.created_at IS NOT NULL
    GROUP BY inviter, invitee
)
SELECT date_trunc('week', invited_at)::DATE AS week_start, count(*) AS invitations,
       count(*) FILTER (active) AS activated, count(*) FILTER (has_reward) AS rewarded,
       count(*) FILTER (has_payout) AS settled,
       avg((epoch_us(paid_at) - epoch_us(invited_at)) / 86400e6) AS mean_days_to_payout
FROM invitations GROUP BY 1
"""

TOP_AGENTS = """
WITH agents AS (
    SELECT partner_type, agent_iin, count(*) AS referrals, count(*) FILTER (delivery) AS delivered,
           count(*) FILTER (NOT delivery) AS failed, count(*) FILTER (delivery IS NULL) AS waiting,
           count(DISTINCT referral_iin) FILTER (delivery) AS people_won
    FROM (SELECT DISTINCT * FROM partner_referrals)
    WHERE partner_type IS NOT NULL AND agent_iin != referral_iin GROUP BY ALL
)
SELECT partner_type,
       row_number() OVER (PARTITION BY partner_type ORDER BY people_won DESC, referrals, agent_iin)
           AS place,
       * EXCLUDE partner_type
FROM agents QUALIFY place <= 20
"""

INVITEE_VALUE = f"""
WITH {_RECORD_CTES}, starts AS (
    SELECT invitee, min(created_at) AS started FROM links
    WHERE invitee IS NOT NULL AND created_at IS NOT NULL GROUP BY invitee
)
SELECT date_trunc('month', started)::DATE AS month_start, count(DISTINCT invitee) AS invitees,
       count(DISTINCT invitee) FILTER (apt_trn_id IS NOT NULL) AS buyers,
       count(apt_trn_id) AS purchases, coalesce(sum(amount), 0) AS spend,
       coalesce(sum(cashback_amount), 0) AS cashback
FROM starts
LEFT JOIN app_customers c ON c.id = invitee
LEFT JOIN ({LATEST_INDICATORS}) i ON i.iin = c.iin
LEFT JOIN cashback_ledger l
       ON l.cli_code = i.cli_code AND is_return = 0 AND row_status IS DISTINCT FROM 'D'
      AND tran_datetime >= started AND tran_datetime < started + INTERVAL 30 DAY
GROUP BY 1
"""

_ANCESTRY_CTES = f"""
{_RECORD_CTES}, invitations AS (SELECT * FROM links WHERE inviter != invitee), sponsors AS (
    SELECT person, first(inviter ORDER BY created_at NULLS LAST, inviter) AS sponsor
    FROM (SELECT DISTINCT unnest([inviter, invitee]) AS person FROM invitations)
    LEFT JOIN invitations ON invitee = person GROUP BY person
), descent AS (
    SELECT person, []::BIGINT[] AS ancestors FROM sponsors WHERE sponsor IS NULL
    UNION ALL
    SELECT s.person, list_prepend(d.person, ancestors) FROM descent d JOIN sponsors s
           ON sponsor = d.person
)
"""

SPONSOR_CHAINS = f"""
WITH RECURSIVE {_ANCESTRY_CTES}
SELECT s.person AS customer_id, sponsor AS sponsor_id, coalesce(ancestors[-1], d.person) AS root_id,
       len(ancestors) AS depth
FROM sponsors s LEFT JOIN descent d ON d.person = s.person
"""

DOWNLINES = f"""
WITH RECURSIVE {_ANCESTRY_CTES}
SELECT customer_id, count(*) FILTER (steps = 1) AS direct, count(*) AS downline,
       max(steps) AS generations
FROM (SELECT unnest(ancestors) AS customer_id, generate_subscripts(ancestors, 1) AS steps
    FROM descent)
GROUP BY customer_id
"""
