"""Additive model of a global mean plus categorical factor effects, fitted stagewise.

The model is stored as tables and applied with joins. Unlike a coefficient vector, it does not
have to fit on one machine, so it scales to any number of stores and products.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import ratio
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft, Snapshot

# Pseudo-count of zero-effect rows added to each level, which shrinks rare levels toward zero.
PRIOR_ROWS = 20

_MEAN_COLUMN = "training_mean"

# The columns whose value combinations define a factor's levels.
Factor = tuple[str, ...]


@dataclass(frozen=True)
class EffectModel:
    """The training mean and one lookup table per factor that maps each level to its `effect`."""

    mean: float
    effects: dict[Factor, DataFrame]

    @classmethod
    def fit(
        cls,
        draft: Draft,
        train_df: DataFrame,
        target: Column,
        factors: Sequence[Factor],
    ) -> "EffectModel":
        """Fit each factor to the residuals of the previous ones and write the model to `draft`.

        The training data is scanned once to aggregate counts and sums per combination of levels.
        If it is empty, the model predicts 0.
        """
        columns = dict.fromkeys(column for factor in factors for column in factor)
        group_stats = materialize(
            train_df.groupBy(*columns).agg(
                F.count("*").alias("rows"), F.sum(target).alias("total")
            )
        )
        mean = F.coalesce(ratio(F.sum("total"), F.sum("rows")), F.lit(0.0)).alias(
            _MEAN_COLUMN
        )
        model = cls(draft.write(_MEAN_COLUMN, group_stats.agg(mean)).first()[0], {})

        residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("so_far"))
        effect = (residual_sum / (F.sum("rows") + PRIOR_ROWS)).alias("effect")
        for factor in factors:
            effects_df = (
                model.predict(group_stats, "so_far").groupBy(*factor).agg(effect)
            )
            model = cls(
                model.mean,
                {
                    **model.effects,
                    factor: draft.write(_effect_column_name(factor), effects_df),
                },
            )
        return model

    @classmethod
    def load(cls, snapshot: Snapshot, factors: Sequence[Factor]) -> "EffectModel":
        """Load a model saved by `fit`."""
        effects = {
            factor: snapshot.read(_effect_column_name(factor)) for factor in factors
        }
        return cls(snapshot.read(_MEAN_COLUMN).first()[0], effects)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add predictions as `prediction_col`. Levels not seen in training have zero effect."""
        predictions = df.withColumn(prediction_col, F.lit(self.mean))
        for factor, effects_df in self.effects.items():
            predictions = (
                predictions.join(effects_df, list(factor), "left")
                .withColumn(
                    prediction_col,
                    F.col(prediction_col) + F.coalesce("effect", F.lit(0.0)),
                )
                .drop("effect")
            )
        return predictions


def _effect_column_name(factor: Factor) -> str:
    return "effect_of_" + "_".join(factor)
