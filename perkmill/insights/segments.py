"""Client segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.money import total
from perkmill.ledger.rows import purchases
from perkmill.plans.lineage import materialize_observed

_FEATURE_EXPRS = {
    "frequency": "ln(purchases)",
    "value": "ln(spend)",
    "recency": "double(idle_days)",
}


def segment_clients(
    ledger: DataFrame, as_of: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster clients with k-means on standardised log purchase count, log spend and recency."""
    clients, metrics = materialize_observed(
        purchases(ledger)
        .filter("amount > 0")
        .groupBy("cli_code")
        .agg(
            F.expr("count(*) AS purchases"),
            total("amount").alias("spend"),
            F.expr(f"datediff(date'{as_of}', max(tran_day)) AS idle_days"),
        ),
        "clients",
        **{f"mean_{name}": f"avg({expr})" for name, expr in _FEATURE_EXPRS.items()},
        **{
            f"spread_{name}": f"stddev_pop({expr})"
            for name, expr in _FEATURE_EXPRS.items()
        },
    )
    z_score_exprs = [
        f"({expr} - {metrics[f'mean_{name}']!r}D) / {metrics[f'spread_{name}']!r}D"
        for name, expr in _FEATURE_EXPRS.items()
        if metrics[f"spread_{name}"]
    ]
    if not z_score_exprs:
        return clients.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(F.expr(f"array({', '.join(z_score_exprs)})"))
    features_df = clients.withColumn("features", feature_vector)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
