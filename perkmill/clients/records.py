"""Bank clients and their version history, identified by the composite key (``id``, ``dep_id``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.plans.skew import skew_join

CLIENT_KEY = ("id", "dep_id")


def get_individual_versions(records_df: DataFrame) -> DataFrame:
    """Return the ``iin``, client key and validity dates of each private individual's versions."""
    versions_df = records_df.filter("kind = 'version' AND typefl = '1'")
    return versions_df.selectExpr("taxcode AS iin", *CLIENT_KEY, "fromdate", "todate")


def summarise_client_codes(records_df: DataFrame) -> DataFrame:
    """Return each client's minimum ``cli_code`` and count of distinct ``codes``, counting null."""
    return (
        records_df.filter("kind = 'client'")
        .select(*CLIENT_KEY, "code")
        .distinct()
        .groupBy(*CLIENT_KEY)
        .agg(F.expr("min(code) AS cli_code"), F.expr("count(*) AS codes"))
    )


def get_clients_as_of(records_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return one row per person with a version valid on ``as_of_date``.

    ``has_client_row`` indicates whether any such version matches a client row, and ``cli_code``
    is the smallest code among the matches.
    """
    valid_versions_df = get_individual_versions(records_df).filter(
        f"date'{as_of_date}' BETWEEN fromdate AND todate"
    )
    return (
        skew_join(valid_versions_df, summarise_client_codes(records_df), CLIENT_KEY)
        .groupBy("iin")
        .agg(
            F.expr("min(cli_code) AS cli_code"),
            F.expr("count(codes) > 0 AS has_client_row"),
        )
    )


def resolve_clients_at_purchase(
    requests_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Resolve each request to the client that was valid on its purchase date.

    Overlapping versions can yield several ``candidates``; the one with the smallest code is used.
    Intervals are matched once per person and day, so the join never duplicates requests.
    """
    request_dates_df = requests_df.selectExpr(
        "request_id", "iin", "to_date(tran_date) AS tran_day"
    )
    lookup_keys_df = request_dates_df.select("iin", "tran_day").distinct()
    valid_versions_df = (
        skew_join(get_individual_versions(records_df), lookup_keys_df, "iin", "inner")
        .filter("tran_day BETWEEN fromdate AND todate")
        .select("iin", "tran_day", *CLIENT_KEY)
        .distinct()
    )
    resolved_df = (
        skew_join(
            valid_versions_df, summarise_client_codes(records_df), CLIENT_KEY, "inner"
        )
        .groupBy("iin", "tran_day")
        .agg(
            F.expr("sum(codes) AS candidates"),
            F.expr("min(struct(cli_code IS NULL, cli_code, id, dep_id)) AS best"),
        )
    )
    return skew_join(request_dates_df, resolved_df, ["iin", "tran_day"]).selectExpr(
        "request_id",
        "coalesce(candidates, 0) AS candidates",
        "best.cli_code AS cli_code",
        "best.id AS client_id",
        "best.dep_id AS dep_id",
    )


def audit_versions(records_df: DataFrame) -> DataFrame:
    """Find clients whose versions overlap, leave gaps, have invalid bounds or lack a client row.

    Uses a sweep line: each version emits +1 on its first day and -1 on the day after its last.
    A running sum of the daily deltas counts the active versions, which avoids a self-join.
    """
    is_valid_version = "(kind = 'version' AND fromdate <= todate) IS TRUE"
    daily_deltas_df = (
        records_df.distinct()
        .selectExpr(
            *CLIENT_KEY,
            "kind",
            f"""inline_outer(IF({is_valid_version}, array(struct(unix_date(fromdate) AS day, 1 AS step),
                                               struct(unix_date(todate) + 1 AS day, -1 AS step)),
                                NULL))""",
        )
        .groupBy(*CLIENT_KEY, "day")
        .agg(
            F.expr("sum(step) AS net_step"),
            F.expr("count_if(step = 1) AS sound"),
            F.expr("count_if(kind = 'version' AND step IS NULL) AS broken"),
            F.expr("bool_or(kind = 'client') AS has_client_row"),
        )
    )
    client_window = "OVER (PARTITION BY id, dep_id ORDER BY day)"
    return (
        daily_deltas_df.selectExpr(
            "*",
            f"sum(net_step) {client_window} AS cover",
            f"lead(day) {client_window} - day AS span",
        )
        .groupBy(*CLIENT_KEY)
        .agg(
            F.expr("sum(sound + broken) AS versions"),
            F.expr("sum(broken) AS broken"),
            F.expr("coalesce(sum(span) FILTER (WHERE cover > 1), 0) AS overlap_days"),
            F.expr("coalesce(sum(span) FILTER (WHERE cover = 0), 0) AS gap_days"),
            F.expr("bool_or(has_client_row) AS has_client_row"),
        )
        .filter(
            "versions > 0 AND (broken + overlap_days + gap_days > 0 OR NOT has_client_row)"
        )
    )
