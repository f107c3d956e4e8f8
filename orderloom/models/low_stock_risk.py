"""Predict the probability that a store-product pair is low on stock at its next reading."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import is_low_stock, stock_gap
from orderloom.models.effects import EffectModel
from orderloom.models.evaluation import (
    ERRORS,
    MEAN_SQUARED,
    PREDICTIONS,
    build_error_report,
)
from orderloom.operators.stock_history import daily_readings, pair_window
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft, Snapshot

# Upper bin edges for each feature: stock above the reorder level (as a multiple of the pair's
# average sales per trading day, and in units) and the average number of days between readings.
_SALES_HEADROOM_BINS = (-2, 0, 0.5, 1, 1.5, 2, 3, 5)
_UNIT_HEADROOM_BINS = (0, 1, 2, 3, 5, 8, 13)
_DAYS_PER_READING_BINS = (2, 4, 8, 16, 32, 64)

# Pad each pair's history with idle days, as its first readings give a noisy estimate of `pace`.
_INITIAL_IDLE_DAYS = 60

# The second factor refines the first, so rare combinations fall back to sales headroom alone.
FACTORS = (("sales_headroom",), ("sales_headroom", "unit_headroom", "pace"))


def train(orders: DataFrame, cutoff: datetime.date, location: str) -> Snapshot:
    """Train on labels known before `cutoff`, and publish the model with its test set predictions.

    The baseline in the error report always predicts the training set's low-stock rate.
    """
    features = materialize(_build_reading_features(orders))
    with Draft(orders.sparkSession, location) as draft:
        train_set = features.filter(F.col("next_date") < cutoff)
        model = EffectModel.fit(
            draft, train_set, F.col("next_low").cast("int"), FACTORS
        )
        test_set = features.filter(F.col("order_date") >= cutoff)
        predictions = draft.write(PREDICTIONS, _predict_risk(model, test_set))
        errors = build_error_report(
            predictions, MEAN_SQUARED, "next_low", "risk", F.lit(model.mean)
        )
        draft.write(ERRORS, errors)
    return draft


def load(snapshot: Snapshot) -> EffectModel:
    """Load the model published by `train`."""
    return EffectModel.load(snapshot, FACTORS)


def predict(model: EffectModel, orders: DataFrame) -> DataFrame:
    """Predict `risk` for each daily reading, including the `next_low` label where it is known."""
    return _predict_risk(model, _build_reading_features(orders))


def _predict_risk(model: EffectModel, features: DataFrame) -> DataFrame:
    risk = F.least(F.greatest("risk", F.lit(0.0)), F.lit(1.0)).alias("risk")
    return model.predict(features, "risk").select(
        *STORE_PRODUCT_KEY, "order_date", "next_low", risk
    )


def _build_reading_features(orders: DataFrame) -> DataFrame:
    """Build each reading's label and features. To avoid leakage, features use no later readings."""
    window = pair_window()
    headroom = -stock_gap()
    avg_sales = F.greatest(F.avg("day_units").over(window), F.lit(1.0))
    history_days = (
        F.datediff("order_date", F.min("order_date").over(window)) + _INITIAL_IDLE_DAYS
    )
    features = daily_readings(orders).select(
        *STORE_PRODUCT_KEY,
        "order_date",
        F.lead("order_date").over(window).alias("next_date"),
        F.lead(is_low_stock()).over(window).alias("next_low"),
        (headroom / avg_sales).alias("sales_headroom"),
        headroom.alias("unit_headroom"),
        (history_days / F.count("*").over(window)).alias("pace"),
    )
    return features.withColumns(
        {
            "sales_headroom": _bucketize("sales_headroom", _SALES_HEADROOM_BINS),
            "unit_headroom": _bucketize("unit_headroom", _UNIT_HEADROOM_BINS),
            "pace": _bucketize("pace", _DAYS_PER_READING_BINS),
        }
    )


def _bucketize(column: str, bin_edges: Sequence[float]) -> Column:
    return sum((F.col(column) > edge).cast("int") for edge in bin_edges)
