"""Predict order fulfillment time in days."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import is_low_stock
from orderloom.models.effects import EffectModel
from orderloom.models.evaluation import (
    ERRORS,
    MEAN_SQUARED,
    PREDICTIONS,
    build_error_report,
)
from orderloom.sources.snapshots import Draft, Snapshot

# Ordered from general to specific, so a new product still gets its category's effect.
FACTORS = (("stock_state", "weekday"), ("category",), ("store_id",), ("product_id",))


def train(orders: DataFrame, cutoff: datetime.date, location: str) -> Snapshot:
    """Train on orders before `cutoff`, evaluate on the rest, and publish the model and results.

    The baseline in the error report always predicts the training mean.
    """
    is_before_cutoff = F.col("order_date") < cutoff
    with Draft(orders.sparkSession, location) as draft:
        train_df = _with_features(orders.filter(is_before_cutoff))
        model = EffectModel.fit(draft, train_df, F.col("fulfillment_days"), FACTORS)
        predictions = predict(model, orders.filter(~is_before_cutoff)).select(
            "order_id", F.col("fulfillment_days").alias("actual_days"), "predicted_days"
        )
        predictions = draft.write(PREDICTIONS, predictions)
        baseline = F.lit(model.mean)
        errors = build_error_report(
            predictions, MEAN_SQUARED, "actual_days", "predicted_days", baseline
        )
        draft.write(ERRORS, errors)
    return draft


def load(snapshot: Snapshot) -> EffectModel:
    """Load a model published by `train`."""
    return EffectModel.load(snapshot, FACTORS)


def predict(model: EffectModel, orders: DataFrame) -> DataFrame:
    """Add `predicted_days` to `orders`. The `fulfillment_days` column is not required."""
    predicted_days = F.greatest("predicted_days", F.lit(0.0)).alias("predicted_days")
    return model.predict(_with_features(orders), "predicted_days").select(
        *orders.columns, predicted_days
    )


def _with_features(orders: DataFrame) -> DataFrame:
    is_out_of_stock = F.col("inventory_on_hand") == 0
    stock_state = (
        F.when(is_out_of_stock, "out").when(is_low_stock(), "low").otherwise("ample")
    )
    return orders.withColumns(
        {"stock_state": stock_state, "weekday": F.weekday("order_date")}
    )
