"""Reorder each customer's cashback requests by event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.operators.keyed import union_all
from perkmill.operators.sequences import (
    RunningTotal,
    with_preceding_max,
    with_preceding_totals,
)
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join
from perkmill.sources.tables import AppendTable, KeyedTable
from perkmill.streaming.ordered import OrderedStreamJob

_CALL_COLUMNS = ("request_id", "iin", "request_ts")
_CALL_SCHEMA = "request_id bigint, iin string, request_ts timestamp_ntz"
_PENDING_SCHEMA = f"{_CALL_SCHEMA}, place bigint, slot bigint, timely_calls bigint"


class CallOrderStream(OrderedStreamJob):
    """Sequences each customer's requests by ``request_ts`` as they arrive in ``request_id`` order.

    A request is ``too_late`` if it is more than ``delay`` older than one already received from the
    same customer. Otherwise it is buffered in ``waiting`` until that customer makes a request more
    than ``delay`` later. At that point no on-time request can precede it, so it is appended to
    ``placed``. Event time is tracked per customer, so unlike with a Spark watermark, the result
    does not depend on micro-batch boundaries.

    A customer's pending requests occupy slots numbered from 1, newest first, which each batch
    reuses. The latest request is always pending, so no other state is needed.
    """

    source_table = "cashback_requests"
    order = ("request_id",)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        delay: timedelta = timedelta(minutes=2),
    ):
        if delay < timedelta(0):
            raise ValueError("the allowed delay cannot be negative")
        super().__init__(spark, inbox, folder)
        self.delay = delay
        self.placed = AppendTable(
            spark, f"{folder}/placed", f"{_CALL_SCHEMA}, place bigint"
        )
        self.too_late = AppendTable(spark, f"{folder}/too_late", _CALL_SCHEMA)
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting",
            _PENDING_SCHEMA,
            ["iin", "slot"],
            bucket_by="iin",
        )

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        if load_name in self.waiting.load_names():
            return
        new_df = batch_df.filter("iin IS NOT NULL").select(*_CALL_COLUMNS)
        requests_df = (
            union_all(
                [new_df, _filter_active_slots(self.waiting.read(matching=new_df))]
            )
            .groupBy(*_CALL_COLUMNS)
            .agg(F.max("timely_calls").alias("counted"))
            .withColumn("is_new", F.isnull("counted"))
        )
        with_max_ts_df = with_preceding_max(
            materialize(requests_df, "calls"),
            ["iin"],
            ["is_new", "request_id"],
            "request_ts",
            "latest",
        )
        exceeds_delay = (F.col("latest") - self.delay > F.col("request_ts")).eqNullSafe(
            True
        )
        flagged_df = materialize(
            with_max_ts_df.withColumn("is_late", F.col("is_new") & exceeds_delay),
            "judged",
        )
        on_time_df = materialize(
            _with_sequence_numbers(flagged_df.filter("NOT is_late").drop("latest")),
            "timely",
        )
        run_concurrently(
            self.spark,
            lambda: self.too_late.append(flagged_df.filter("is_late"), load_name),
            lambda: self.placed.append(on_time_df.filter(exceeds_delay), load_name),
        )
        # Update the state last: it commits the batch, so any earlier retry produces the same rows.
        self.waiting.upsert(on_time_df.filter(~exceeds_delay), load_name)

    def result(self) -> DataFrame:
        """Return all requests so far. Pending ones have a provisional sequence number."""
        requests_df = union_all(
            [
                self.placed.read(),
                _filter_active_slots(self.waiting.read()),
                self.too_late.read(),
            ]
        )
        return requests_df.selectExpr(
            *_CALL_COLUMNS, "place IS NULL AS too_late", "place"
        )


def _filter_active_slots(slots_df: DataFrame) -> DataFrame:
    """Keep the slots written by each customer's latest batch. Higher slots hold stale rows."""
    latest_df = slots_df.filter("slot = 1").select("iin", "timely_calls")
    return skew_join(slots_df, latest_df, latest_df.columns, "left_semi")


def _with_sequence_numbers(on_time_df: DataFrame) -> DataFrame:
    """Number the pending and new requests, counting back from each customer's ``timely_calls``."""
    customer_stats_df = on_time_df.groupBy("iin").agg(
        F.expr("max(request_ts) AS latest"),
        F.expr("count(*) AS open_calls"),
        F.expr("coalesce(max(counted), 0) + count_if(is_new) AS timely_calls"),
    )
    order_by = ["request_ts", "request_id"]
    ranked_df = with_preceding_totals(
        on_time_df, ["iin"], order_by, {"earlier": RunningTotal("1")}
    )
    return skew_join(ranked_df, customer_stats_df, "iin").selectExpr(
        "*", "open_calls - earlier AS slot", "timely_calls - slot + 1 AS place"
    )
