"""Streaming jobs that monitor cashback call traffic by partner and by person."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.cashback.screening import request_kind
from perkmill.functions.money import total
from perkmill.functions.text import with_null_label
from perkmill.functions.times import epoch_micros, instant_to_ntz, ntz_to_instant
from perkmill.operators.keyed import union_all
from perkmill.sources.tables import KeyedTable
from perkmill.streaming.job import StreamJob

_HOURS_SCHEMA = """
    hour_start timestamp_ntz, company_name string, quotes bigint, postings bigint, refunds bigint,
    other_calls bigint, posted_amount decimal(29,2), refunded_amount decimal(29,2)"""

_SESSIONS_SCHEMA = """
    iin string, first_ts timestamp_ntz, last_ts timestamp_ntz, calls bigint, quotes bigint,
    postings bigint, refunds bigint, posted_amount decimal(29,2), absorbed boolean"""

_CALL_KINDS = {"quotes": "quote", "postings": "post", "refunds": "reverse"}


class PartnerHoursStream(StreamJob):
    """Aggregates call counts and purchase volume per partner and hour, including the current hour.

    There is no watermark: state is only one row per partner and hour, so all late calls can count.
    """

    source_table = "cashback_requests"
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", _HOURS_SCHEMA, ["hour_start", "company_name"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        calls = df.withColumns(
            {
                "arrived": ntz_to_instant("request_ts"),
                "company_name": with_null_label("company_name"),
                "kind": request_kind(),
            }
        )
        return (
            calls.groupBy(F.window("arrived", "1 hour"), "company_name")
            .agg(
                *_build_call_aggregates(),
                F.expr("count_if(kind = 'ignored') AS other_calls"),
                total("amount", "kind = 'reverse'").alias("refunded_amount"),
            )
            .withColumn("hour_start", instant_to_ntz("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class SessionStream(StreamJob):
    """Sessionizes each person's calls, splitting on inactivity gaps longer than ``gap_minutes``.

    Spark's session windows would emit a session only after it closes, and would sort all calls for
    a hot key in one task. Instead, each batch is pre-aggregated by person and time bucket. A bucket
    is as long as the gap, so it cannot span two sessions. These few partial sessions are merged
    with the person's stored sessions. If a late call bridges two stored sessions, they are merged
    and the superseded row is marked ``absorbed``.
    """

    source_table = "cashback_requests"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, gap_minutes: int = 30
    ):
        super().__init__(spark, inbox, folder)
        self.gap_minutes = gap_minutes
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            _SESSIONS_SCHEMA,
            ["iin", "first_ts"],
            bucket_by="iin",
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        min_ts = batch_df.agg(F.min("request_ts")).first()[0]
        if min_ts is None:
            return
        time_bucket = F.floor(
            epoch_micros("request_ts") / (self.gap_minutes * 60_000_000)
        )
        new_df = (
            batch_df.filter("iin IS NOT NULL")
            .withColumns({"kind": request_kind(), "slot": time_bucket})
            .groupBy("iin", "slot")
            .agg(
                F.expr("min(request_ts) AS first_ts"),
                F.expr("max(request_ts) AS last_ts"),
                F.expr("count(*) AS calls"),
                *_build_call_aggregates(),
            )
        )
        cutoff = min_ts - timedelta(minutes=self.gap_minutes)
        is_candidate = F.expr(f"last_ts >= timestamp_ntz'{cutoff}'")
        existing_df = self.sessions.read(batch_df.select("iin"), is_candidate).filter(
            "NOT absorbed"
        )
        self.sessions.upsert(
            self._changed_sessions(union_all([new_df, existing_df])), batch_name
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter("NOT absorbed").drop("absorbed")

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions and return the changed ones. New rows have a non-null ``slot``."""
        window = "PARTITION BY iin ORDER BY first_ts"
        prev_end = f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        sum_columns = ("calls", *_CALL_KINDS, "posted_amount")
        return (
            partial_sessions.selectExpr(
                "*",
                f"first_ts > {prev_end} + INTERVAL {self.gap_minutes} MINUTES AS paused",
            )
            .selectExpr("*", f"count_if(paused) OVER ({window}) AS session")
            .groupBy("iin", "session")
            .agg(
                F.expr("min(first_ts) AS start"),
                F.expr("max(last_ts) AS last_ts"),
                *[F.expr(f"sum({name}) AS {name}") for name in sum_columns],
                F.expr("count(slot) AS new_pieces"),
                F.expr(
                    "collect_list(first_ts) FILTER (WHERE slot IS NULL) AS stored_starts"
                ),
            )
            .filter("new_pieces > 0")
            .selectExpr(
                "*", "explode(array_union(array(start), stored_starts)) AS first_ts"
            )
            .selectExpr("*", "first_ts != start AS absorbed")
        )


def _build_call_aggregates() -> list[Column]:
    counts = [
        F.expr(f"count_if(kind = '{kind}') AS {name}")
        for name, kind in _CALL_KINDS.items()
    ]
    return [*counts, total("amount", "kind = 'post'").alias("posted_amount")]
