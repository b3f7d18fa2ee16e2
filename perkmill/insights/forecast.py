"""Daily cashback cost forecasts per partner."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.ledger.rows import IS_ACTIVE


def forecast_cost(
    ledger: DataFrame, start_date: date, cutoff: date, days: int = 30
) -> DataFrame:
    """Forecast each channel's daily cost for ``days`` days starting at ``cutoff``.

    Fits a least-squares regression to daily costs in ``[start_date, cutoff)``. The regressors are
    the weekday, a linear trend and the day of the month, which captures budget exhaustion. All
    channels share one design matrix, so each coefficient is a fixed weighted sum of a channel's
    daily costs and can be computed with a plain aggregation.
    """
    train_dates = [
        start_date + timedelta(days=i) for i in range((cutoff - start_date).days)
    ]
    forecast_dates = [cutoff + timedelta(days=i) for i in range(days)]
    design_pinv = np.linalg.pinv(
        [_build_regressors(day, start_date) for day in train_dates]
    )
    coefficients_sql = ", ".join(
        f"sum(cost * {_double_array_sql(weights)}[day_no])" for weights in design_pinv
    )
    stack_args = ", ".join(
        f"date'{day}', {_double_array_sql(_build_regressors(day, start_date))}"
        for day in forecast_dates
    )
    forecast_sql = " + ".join(
        f"coefficients[{i}] * regressors[{i}]" for i in range(len(design_pinv))
    )
    return (
        ledger.filter(f"{IS_ACTIVE} AND channel_type IS NOT NULL")
        .filter(f"tran_datetime >= timestamp_ntz'{start_date}'")
        .filter(f"tran_datetime < timestamp_ntz'{cutoff}'")
        .groupBy(
            "channel_type",
            F.expr(f"datediff(tran_datetime, date'{start_date}') AS day_no"),
        )
        .agg(F.expr("double(coalesce(sum(cashback_amount), 0)) AS cost"))
        .groupBy("channel_type")
        .agg(F.expr(f"array({coefficients_sql}) AS coefficients"))
        .selectExpr("*", f"stack({days}, {stack_args}) AS (forecast_date, regressors)")
        .selectExpr("channel_type", "forecast_date", f"{forecast_sql} AS forecast")
    )


def _build_regressors(day: date, start_date: date) -> list[float]:
    weekday_one_hot = [float(day.weekday() == weekday) for weekday in range(7)]
    return [*weekday_one_hot, (day - start_date).days, day.day]


def _double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
