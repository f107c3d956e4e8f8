"""Detect loads that pass validation but deviate from their sender's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import ratio
from orderloom.operators.joins import join_summary
from orderloom.operators.validation import is_accepted
from orderloom.sources.scratch import materialize

# Reason code prefixes, used to group rejects by type.
REJECT_TYPES = ("malformed", "missing", "invalid", "negative", "duplicate")
VOLUME = "volume"
PRICE = "price"

# Senders with fewer loads than this fall back to the global baseline.
_MIN_LOADS = 8
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Expected noise on the natural log scale, for a load's row count and for a single row's price.
_VOLUME_NOISE = 0.25
_PRICE_NOISE = 0.3


def score_load_anomalies(
    loads: DataFrame, validated: DataFrame, threshold: float
) -> DataFrame:
    """Score each load's volume, reject rates and price level against its sender's baseline.

    Scores are robust z-scores: the deviation from the sender's median, scaled by the interquartile
    range combined with the sampling noise for a load of that size. This keeps past anomalies from
    shifting the baseline and avoids flagging a tiny load for one bad row. Volume and price scores
    are signed; reject scores only count increases. `anomaly_score` is the largest absolute score,
    `main_signal` names its signal, and `is_anomaly` is true if it reaches the threshold.
    """
    signals = materialize(_compute_signals(loads, validated))
    scored = _with_baseline_quartiles(signals)
    robust_stddev = (F.col("usual")[2] - F.col("usual")[0]) / _NORMAL_IQR
    score = (F.col("value") - F.col("usual")[1]) / F.hypot(robust_stddev, "noise")
    is_reject_signal = F.col("signal").isin(*REJECT_TYPES)
    scored = scored.withColumn(
        "score",
        F.when(is_reject_signal, F.greatest(score, F.lit(0.0))).otherwise(score),
    )

    def max_score_where(condition: Column) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col("score"))), F.lit(0.0))

    return (
        scored.groupBy("load_id", "sender", "source_rows", "rejected")
        .agg(
            max_score_where(F.col("signal") == VOLUME).alias("volume_score"),
            max_score_where(is_reject_signal).alias("reject_score"),
            max_score_where(F.col("signal") == PRICE).alias("price_score"),
            F.max(F.abs("score")).alias("anomaly_score"),
            F.max_by("signal", F.struct(F.abs("score"), "signal")).alias("main_signal"),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
    )


def _compute_signals(loads: DataFrame, validated: DataFrame) -> DataFrame:
    """Return one row per load and signal, with its `value` and expected sampling `noise`."""
    log_price = F.when(is_accepted() & (F.col("unit_price") > 0), F.log("unit_price"))
    rows = materialize(
        validated.select("load_id", "product_id", "reasons", log_price.alias("price"))
    )
    median_prices = rows.groupBy("product_id").agg(
        F.percentile_approx("price", 0.5).alias("typical")
    )
    load_stats = (
        join_summary(rows, median_prices, ["product_id"])
        .groupBy("load_id")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(~is_accepted()).alias("rejected"),
            *(
                F.count_if(F.col("reasons").contains(prefix)).alias(prefix)
                for prefix in REJECT_TYPES
            ),
            F.count("price").alias("priced"),
            F.percentile_approx(F.col("price") - F.col("typical"), 0.5).alias(PRICE),
        )
        # A duplicate id rejects two rows but counts as a single error.
        .withColumn("duplicate", F.col("duplicate") / 2)
    )

    def build_signal(name: str, value: Column, noise: Column) -> Column:
        return F.struct(
            F.lit(name).alias("signal"), value.alias("value"), noise.alias("noise")
        )

    row_count = F.col("source_rows")
    # The arcsine transform stabilises a proportion's variance, so it depends only on the row count.
    signals = F.array(
        build_signal(VOLUME, F.log1p(row_count), F.lit(_VOLUME_NOISE)),
        build_signal(PRICE, F.col(PRICE), ratio(F.lit(_PRICE_NOISE), F.sqrt("priced"))),
        *(
            build_signal(
                name,
                F.asin(F.sqrt(ratio(F.col(name), row_count))),
                ratio(F.lit(0.5), F.sqrt(row_count)),
            )
            for name in REJECT_TYPES
        ),
    )
    return (
        loads.join(load_stats, "load_id", "left")
        .fillna({"sender": "", "source_rows": 0, "rejected": 0})
        .select("load_id", "sender", "source_rows", "rejected", F.inline(signals))
        .filter(F.col("value").isNotNull())
    )


def _with_baseline_quartiles(signals: DataFrame) -> DataFrame:
    """Add `usual`, the signal's three quartiles per sender, falling back to global quartiles."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    sender_quartiles = signals.groupBy("sender", "signal").agg(
        F.when(F.count("*") >= _MIN_LOADS, quartiles).alias("own")
    )
    global_quartiles = signals.groupBy("signal").agg(quartiles.alias("overall"))
    # `global_quartiles` is safe to broadcast: it has one row for each of the seven signals.
    return (
        join_summary(signals, sender_quartiles, ["sender", "signal"])
        .join(F.broadcast(global_quartiles), "signal")
        .withColumn("usual", F.coalesce("own", "overall"))
    )
