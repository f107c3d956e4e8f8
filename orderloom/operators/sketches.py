"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import format_month, order_month, received_date
from orderloom.functions.measures import as_money, revenue
from orderloom.operators.sales import ALL
from orderloom.schemas import STORE_PRODUCT_KEY, TOTAL_MONEY

# 2**14 registers give a standard error of 0.8%, and small counts are nearly exact.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Doubles keep cent precision below this amount. Reaching it takes at least the quantity below.
_MAX_EXACT_DOUBLE = 10**13
_UNITS_TO_EXCEED_DOUBLE = 1000
# Partial sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def monthly_assortment_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of products per store and month."""
    return orders.groupBy("store_id", order_month().alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64("product_id"), _SKETCH_BITS).alias("products"),
    )


def assortment_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each store's distinct products from sketches, per month and across 'ALL' months.

    A store and month may have multiple sketches, for example from separate runs.
    """
    periods = F.explode(F.array(format_month(F.col("order_month")), F.lit(ALL)))
    return (
        sketches.withColumn("period", periods)
        .groupBy("store_id", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
    )


def order_value_quantiles(orders: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return an observed order value per category and percentile, within 0.05% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = orders.groupBy("category").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(
            revenue().cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias("found"),
    )
    estimates = summaries.select(
        "category",
        "orders",
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), "found")).alias(
            "percentile", "near"
        ),
    )

    # The sketch uses doubles, so look up the exact value of large estimates in the few large orders.
    # The quantity filter is pushed down to the scan, where it usually skips every row group.
    large_values = (
        orders.filter(F.col("quantity") >= _UNITS_TO_EXCEED_DOUBLE)
        .filter(revenue() >= _MAX_EXACT_DOUBLE)
        .groupBy("category", revenue().cast("double").alias("near"))
        .agg(F.min(revenue()).alias("exact"))
    )
    value = as_money(F.coalesce("exact", F.col("near").cast(TOTAL_MONEY)))
    return estimates.join(large_values, ["category", "near"], "left").select(
        "category", "percentile", "orders", value.alias("approx_value")
    )


def busiest_pairs(orders: DataFrame, min_share: float) -> DataFrame:
    """Find store-product pairs with at least `min_share` of orders, using a frequent-items sketch.

    The count error is under a quarter of the threshold, so every pair that meets it is returned,
    and none below half of it. The orders are scanned once and only sketches are shuffled.
    """
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    pair_key = F.to_json(F.struct(*STORE_PRODUCT_KEY))
    partial_sketches = orders.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("orders"),
        F.call_function("approx_top_k_accumulate", pair_key, max_items_tracked).alias(
            "sketch"
        ),
    )
    # Spark cannot combine zero sketches. With a constant grouping key, empty input yields no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("orders").alias("orders"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        merged.select("orders", F.inline(top_k))
        .filter(F.col("count") >= 0.75 * min_share * F.col("orders"))
        .withColumn(
            "pair", F.from_json("item", orders.select(*STORE_PRODUCT_KEY).schema)
        )
        .select("pair.*", F.col("count").alias("approx_orders"))
    )


def update_overlap(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Estimate the distinct pending order ids per month received, and how many are already stored.

    Sketch intersection is inaccurate for a small month against a large table. Instead, ids are
    joined on a 64-bit hash that is cheap to shuffle, and sketches are only used for counting.
    """
    month = F.trunc(received_date(), "month").alias("received_month")
    id_hash = F.xxhash64("order_id").alias("id")
    stored_ids = orders.select(id_hash, F.lit(True).alias("is_stored"))

    def approx_distinct(ids: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(ids, _SKETCH_BITS + 2))

    pending = approx_distinct(F.col("id"))
    matched = approx_distinct(F.when(F.col("is_stored"), F.col("id")))
    return (
        updates.select(month, id_hash)
        .join(stored_ids, "id", "left")
        .groupBy("received_month")
        .agg(
            pending.alias("approx_orders"),
            F.least(matched, pending).alias("approx_stored"),
        )
    )
