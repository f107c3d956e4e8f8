"""Evaluate a model against a simple baseline on held-out data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Datasets that every model job publishes alongside the model.
PREDICTIONS = "predictions"
ERRORS = "errors"

MEAN_SQUARED = "mean_squared_error"
MEAN_ABSOLUTE = "mean_absolute_error"
_LOSSES: dict[str, Callable[[Column], Column]] = {
    MEAN_SQUARED: lambda error: error * error,
    MEAN_ABSOLUTE: F.abs,
}


def build_error_report(
    predictions: DataFrame,
    metric: str,
    label_col: str,
    prediction_col: str,
    baseline: Column,
) -> DataFrame:
    """Return a single row with the model and baseline errors, ignoring rows with a null label."""
    loss = _LOSSES[metric]
    label = F.col(label_col).cast("double")
    return predictions.agg(
        F.lit(metric).alias("metric"),
        F.count(label).alias("scored_rows"),
        F.avg(loss(F.col(prediction_col) - label)).alias("model_error"),
        F.avg(loss(baseline - label)).alias("baseline_error"),
    )
