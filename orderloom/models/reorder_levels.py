"""Recommend reorder levels that cover demand during the replenishment lead time."""

import datetime
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import is_low_stock, sum_or_zero
from orderloom.operators.joins import join_summary
from orderloom.operators.stock_history import daily_readings, pair_window
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize

# Search grid for the mean delay (lead time) in days, spaced about 7% apart.
_DELAYS = np.geomspace(1, 730, 101)[1:]
# Hierarchical priors: a pair's delay defaults to its store's, a store's to the chain's, and the
# chain's to one week. The spreads are the priors' standard deviations on the log scale.
_DEFAULT_DELAY_DAYS = 7.0
_PAIR_SPREAD = 0.7
_STORE_SPREAD = 0.35
_CHAIN_SPREAD = 1.0
# Minimum days to average sales over, so one early sale does not inflate a new pair's demand.
_MIN_DAYS = 56


def recommend_reorder_levels(
    orders: DataFrame,
    report_date: datetime.date,
    history_days: int,
    service_level: float,
) -> DataFrame:
    """Recommend a reorder level per pair that avoids a stockout with probability `service_level`.

    Demand is modelled by the mean and variance of the pair's daily units over the `history_days` up
    to the report date, including days without sales. Lead time is estimated from every low-stock
    reading in that period. These observations are censored: each shows whether a delivery arrived
    before the next reading, however much later, but not when. The recommendation is expected lead
    time demand plus safety stock for the variance of both, assuming memoryless lead times.
    """
    pairs = materialize(_build_pair_history(orders, report_date, history_days))
    # Aggregate identical waits into counts, so a store has at most two entries per day of history.
    waits = pairs.select("store_id", F.inline_outer("waits"))
    waits_agg = F.collect_list(
        F.when(F.col("n") > 0, F.struct("days", "rose", "n"))
    ).alias("waits")

    def pool_waits(*group_cols: str) -> DataFrame:
        wait_counts = waits.groupBy(*group_cols, "days", "rose").agg(
            F.sum("n").alias("n")
        )
        return wait_counts.groupBy(*group_cols).agg(waits_agg)

    (chain_delay,) = (
        pool_waits()
        .select(_estimate_mean_delay(F.lit(_DEFAULT_DELAY_DAYS), _CHAIN_SPREAD))
        .first()
    )
    store_delay = _estimate_mean_delay(F.lit(chain_delay), _STORE_SPREAD).alias(
        "store_delay"
    )
    stores = pool_waits("store_id").select("store_id", store_delay)
    pairs_with_prior = join_summary(pairs, stores, ["store_id"])
    pair_delay = _estimate_mean_delay(F.col("store_delay"), _PAIR_SPREAD)

    demand = F.col("daily_demand")
    delay = F.col("replenishment_days")
    stddev = F.sqrt(delay * F.col("demand_variance") + (demand * delay) ** 2)
    safety_stock = NormalDist().inv_cdf(service_level) * stddev
    recommended_level = F.greatest(F.ceil(demand * delay + safety_stock), F.lit(0))
    return pairs_with_prior.withColumn("replenishment_days", pair_delay).select(
        *STORE_PRODUCT_KEY,
        demand,
        delay,
        safety_stock.alias("safety_stock"),
        "reorder_level",
        recommended_level.alias("advised_level"),
        (recommended_level - F.col("reorder_level")).alias("level_change"),
    )


def _build_pair_history(
    orders: DataFrame, report_date: datetime.date, history_days: int
) -> DataFrame:
    """Return each pair's current reorder level, demand and `waits` (at most one per day)."""
    readings = daily_readings(
        orders.filter(F.col("order_date") <= report_date)
    ).withColumns(
        {
            "age": F.datediff(F.lit(report_date), "order_date"),
            "days_to_next": F.datediff(
                F.lead("order_date").over(pair_window()), "order_date"
            ),
            "next_stock": F.lead("inventory_on_hand").over(pair_window()),
        }
    )
    is_recent = F.col("age") < history_days
    units = F.when(is_recent, F.col("day_units").cast("double"))
    days = F.least(F.greatest(F.max("age") + 1, F.lit(_MIN_DAYS)), F.lit(history_days))
    demand = sum_or_zero(units) / days

    is_observed_wait = is_recent & is_low_stock() & F.col("days_to_next").isNotNull()
    is_restocked = F.col("next_stock") > F.col("inventory_on_hand")
    wait = F.struct(
        F.col("days_to_next").alias("days"),
        is_restocked.alias("rose"),
        F.lit(1).alias("n"),
    )
    return readings.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max_by("reorder_level", "order_date").alias("reorder_level"),
        demand.alias("daily_demand"),
        F.greatest(sum_or_zero(units**2) / days - demand**2, F.lit(0.0)).alias(
            "demand_variance"
        ),
        F.collect_list(F.when(is_observed_wait, wait)).alias("waits"),
    )


def _estimate_mean_delay(prior_delay: Column, prior_spread: float) -> Column:
    """Return the maximum a posteriori (MAP) mean delay for a row's interval-censored `waits`."""

    def score_delay(delay: Column) -> Column:
        def add_log_likelihood(acc: Column, wait: Column) -> Column:
            log_survival = wait["days"] * F.log1p(-1 / delay)
            log_likelihood = F.when(
                wait["rose"], F.log1p(-F.exp(log_survival))
            ).otherwise(log_survival)
            return acc + wait["n"] * log_likelihood

        log_prior = -((F.log(delay / prior_delay) / prior_spread) ** 2) / 2
        return F.struct(
            F.aggregate("waits", log_prior, add_log_likelihood).alias("fit"),
            delay.alias("delay"),
        )

    scored_delays = F.transform(F.lit(_DELAYS), score_delay)
    return F.when(F.size("waits") > 0, F.array_max(scored_delays)["delay"]).otherwise(
        prior_delay
    )
