"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstream.functions.money import cost_sum
from tillstream.retail.spend import invoice_day
from tillstream.retail.summaries import is_purchase
from tillstream.session import run_concurrently
from tillstream.sources.folders import materialize

_RFM_COLUMNS = ("recency_days", "active_days", "total_cost")


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, number of active days and total spend from paid purchases.

    Recency is measured in days before the latest paid purchase across all customers.
    """
    paid_lines = lines.where(
        is_purchase() & F.col("customer_id").isNotNull() & (F.col("unit_price") > 0)
    )
    daily_spend = (
        paid_lines.groupBy("customer_id", invoice_day())
        .agg(cost_sum().alias("cost"))
        .where(F.col("cost") > 0)
    )
    customers = daily_spend.groupBy("customer_id").agg(
        F.max("invoice_day").alias("last_day"),
        count("*").alias("active_days"),
        F.sum("cost").alias("total_cost"),
    )
    customers = materialize(customers, "customers")
    as_of_date = lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    return customers.withColumn(
        "recency_days", datediff(as_of_date, "last_day")
    ).select("customer_id", *_RFM_COLUMNS)


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Add a k-means ``segment`` column to ``customer_activity``, numbered in ascending order of spend.

    The RFM metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    K-means can converge to a local optimum, so it runs once per seed and the lowest-cost model is used.
    """
    customers = customer_activity(lines)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(_standardized_logs(customers)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.005).fit(features_df)

    model = min(
        run_concurrently(lines.sparkSession, fit, seeds),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroid_spends = [
        centroid[_RFM_COLUMNS.index("total_cost")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def _standardized_logs(customers: DataFrame) -> list[Column]:
    log_cols = [log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        ]
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
