"""Repeat purchase probability per customer."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    expm1,
    lit,
    log,
    log1p,
    when,
)

from tillstream.retail.spend import invoice_day
from tillstream.retail.summaries import purchases_before
from tillstream.sources.folders import materialize

_log = logging.getLogger(__name__)


def repeat_purchase_probability(
    lines: DataFrame, start: date, horizon_days: int = 14, training_windows: int = 3
) -> DataFrame:
    """Predict each existing customer's probability of purchasing in the ``horizon_days`` days from ``start``.

    Trains a logistic regression on the last ``training_windows`` windows of that length before ``start``, with
    features as of each window's start and a purchase within it as the label. Windows start a week apart;
    with only one, a single slow week would bias every probability. If the training data lacks either
    class, no model can be fitted and the prediction falls back to each customer's own purchase rate.
    """
    purchases = purchases_before(lines, start).dropna(subset=["customer_id"])
    purchase_days = materialize(
        purchases.select("customer_id", invoice_day()).distinct(), "purchase-days"
    )
    cutoffs = [
        start - timedelta(days=horizon_days, weeks=weeks_back)
        for weeks_back in range(training_windows)
    ]
    snapshots = [
        _build_customer_features(purchase_days, cutoff, horizon_days)
        for cutoff in cutoffs
    ]
    train_df = materialize(reduce(DataFrame.unionByName, snapshots), "examples")
    customers = _build_customer_features(purchase_days, start, horizon_days)

    class_counts = train_df.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    if all(class_counts):
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-5)
            .fit(train_df)
            .transform(customers)
        )
        probability = vector_to_array("probability")[1]
    else:
        _log.warning(
            "the history before %s lacks buyers or non-buyers; using each customer's own rate",
            start,
        )
        scored = customers
        probability = -expm1(-horizon_days * col("daily_rate"))
    rounded = F.round(probability, 6).alias("probability")
    return scored.select("customer_id", "last_purchase_day", "purchase_days", rounded)


def _build_customer_features(
    purchase_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features from purchases before ``cutoff``; ``label`` marks a purchase within the horizon.

    The features are rates and recent counts, so they are comparable across short and long histories.
    """
    days_ago = datediff(lit(cutoff), "invoice_day")
    customer_stats = purchase_days.groupBy("customer_id").agg(
        F.max(when(days_ago > 0, col("invoice_day"))).alias("last_purchase_day"),
        count_if(days_ago > 0).alias("purchase_days"),
        count_if(days_ago.between(1, 2 * horizon_days)).alias("recent_days"),
        F.max(days_ago).alias("tenure"),
        bool_or(days_ago.between(1 - horizon_days, 0)).cast("double").alias("label"),
    )
    customer_stats = customer_stats.where(col("purchase_days") > 0)
    customer_rates = customer_stats.withColumn(
        "daily_rate", col("purchase_days") / (col("tenure") + horizon_days)
    )
    missed_purchases = datediff(lit(cutoff), "last_purchase_day") * col("daily_rate")
    features = array(log("daily_rate"), log1p(missed_purchases), log1p("recent_days"))
    return customer_rates.withColumn("features", array_to_vector(features))
