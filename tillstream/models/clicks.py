"""Click probability prediction for ad impressions.

The model multiplies a base rate by one factor each for site section, device and page. Factors are fitted
sequentially as observed clicks over currently expected clicks, and shrunk towards 1 where data is sparse.
They are stored as lookup tables rather than coefficients, so page cardinality can grow without bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    substring_index,
    trim,
)

from tillstream.ads.attribution import (
    ATTRIBUTION_WINDOW,
    page_path,
    filter_placed_impressions,
    with_clicked,
)
from tillstream.ads.feeds import CLICKS, IMPRESSIONS
from tillstream.functions import clock
from tillstream.sources.folders import materialize

# Pseudocount added to both observed and expected clicks to smooth each factor.
_PRIOR_CLICKS = 8
_MIN_PROBABILITY = 0.0001
_MAX_PROBABILITY = 0.99


def _features() -> dict[str, Column]:
    """Return the feature columns from coarsest to finest. Missing values form their own category."""
    raw_features = {
        "_section": substring_index(page_path(), "/", 2),
        "_device": lower(trim("device")),
        "_page": page_path(),
    }
    return {name: coalesce(value, lit("")) for name, value in raw_features.items()}


@dataclass(frozen=True)
class ClickModel:
    base_rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> ClickModel:
        """Fit the model in a single pass over impressions with ``page_path``, ``device`` and ``clicked`` columns."""
        features = _features()
        count_exprs = count("*").alias("shown"), count_if("clicked").alias("clicked")
        counts = materialize(
            train_df.withColumns(features).groupBy(*features).agg(*count_exprs),
            "click-cells",
        )
        total_impressions, total_clicks = counts.agg(
            F.sum("shown"), F.sum("clicked")
        ).first()
        base_rate = ((total_clicks or 0) + 1) / ((total_impressions or 0) + 2)

        factors = {}
        counts = counts.withColumn("expected", col("shown") * base_rate)
        for feature in features:
            factor = F.round(
                (F.sum("clicked") + _PRIOR_CLICKS)
                / (F.sum("expected") + _PRIOR_CLICKS),
                9,
            )
            factors[feature] = materialize(
                counts.groupBy(feature).agg(factor.alias("_factor")), "click-factor"
            )
            counts = _apply_feature_factors(
                counts, "expected", feature, factors[feature]
            )
        return cls(base_rate, factors)

    def predict(self, impressions: DataFrame) -> DataFrame:
        """Add a ``probability`` column to a batch or streaming DataFrame of impressions."""
        scored = impressions.withColumns(
            {**_features(), "probability": lit(self.base_rate)}
        )
        for feature, factors in self.factors.items():
            scored = _apply_feature_factors(scored, "probability", feature, factors)
        clipped = least(
            greatest("probability", lit(_MIN_PROBABILITY)), lit(_MAX_PROBABILITY)
        )
        return scored.select(*impressions.columns, clipped.alias("probability"))


def _apply_feature_factors(
    df: DataFrame, column: str, feature: str, factors: DataFrame
) -> DataFrame:
    scaled = col(column) * coalesce("_factor", lit(1.0))
    return df.join(factors, feature, "left").withColumn(column, scaled).drop("_factor")


def train_and_score(
    impressions: DataFrame,
    clicks: DataFrame,
    start: date,
    attribution_window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Train on events before ``start``, and return later impressions with their probability and actual outcome.

    Training excludes impressions within ``attribution_window`` before ``start``, as their clicks may still arrive.
    """
    cutoff = clock.literal(start)
    impression_time = col(IMPRESSIONS.time)
    placed_impressions = filter_placed_impressions(impressions).select(
        "ad_id", IMPRESSIONS.time, "page_path", "device"
    )
    train_df = placed_impressions.where(
        impression_time < cutoff - lit(attribution_window)
    )
    model = ClickModel.fit(
        with_clicked(
            train_df, clicks.where(col(CLICKS.time) < cutoff), attribution_window
        )
    )
    test_df = placed_impressions.where(impression_time >= cutoff)
    return model.predict(
        with_clicked(
            test_df, clicks.where(col(CLICKS.time) >= cutoff), attribution_window
        )
    )
