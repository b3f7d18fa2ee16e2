"""Declared schemas of the input tables. See the README for a description of each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "cashback_ledger": """
        apt_trn_id string, tran_datetime timestamp_ntz, refer string, cli_code string,
        amount decimal(19,2), cashback_amount decimal(19,2), cashback_percent decimal(19,2),
        channel_type string, is_return smallint, product_name string, user_channel string,
        row_status string""",
    "cashback_requests": """
        request_id bigint, request_ts timestamp_ntz, refer string, iin string,
        tran_date timestamp_ntz, amount decimal(19,2), company_name string, company_product string,
        bank_product string, card_idn string, is_reverse smallint, param string""",
    "partner_bonuses": "request_id bigint, bonus_amount decimal(19,2)",
    "loyalty_indicators": """
        iin string, report_date date, cli_code string, loyalty_category string,
        guaranteed_percent decimal(7,2), transaction_percent decimal(7,2)""",
    "lookup_entries": """
        kind string, code string, product_name string, match_rank int, rate decimal(7,2),
        app_rate decimal(7,2), trn_limit decimal(19,2), month_limit decimal(19,2),
        reduced_limit decimal(19,2), referral_cashback decimal(22,3), lat double, lng double""",
    "mark_pages": "page_id bigint, fetched_at timestamp_ntz, body string",
    "app_customers": """
        id bigint, iin string, last_name string, first_name string, middle_name string""",
    "client_records": """
        id bigint, dep_id bigint, kind string, code string, taxcode string, fromdate date,
        todate date, typefl string""",
    "partner_referrals": """
        id bigint, agent_iin string, referral_iin string, partner_type string, delivery boolean,
        expired boolean""",
    "partner_rewards": """
        orig_id bigint, customer_id bigint, trn_id string, change_date timestamp_ntz,
        cli_code string, referal_name string, event_type_name string,
        cashback_amount decimal(19,2), loyalty_status smallint""",
    "referral_records": """
        kind string, trn_id string, customer_id_hi bigint, customer_id bigint,
        created_at timestamp_ntz, fio_agent string, fio_referral string, is_error boolean,
        is_cashback_f_activate_etn boolean, is_cashback_f_invite boolean, cust_id bigint,
        cust_id_2 bigint, refer_type string, invitation_date timestamp_ntz,
        referral_cashback decimal(22,3), loyalty_status smallint, fio string, merchant_id string,
        rrn string, status string, trn_date timestamp_ntz, etn_count decimal(22,6),
        pan_number string""",
    "restaurants": "id bigint, franchise_name string, city string, lat double, lng double",
    "weather": "lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, wthr_date string",
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null."""
    return df.to(StructType.fromDDL(schema))
