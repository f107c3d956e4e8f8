"""Current stock and the reorder queue.

Every order includes a stock reading for its store-product pair, and the pair's latest order gives
its current position. The latest order is found with an aggregate rather than a window, so each task
reduces a hot key to one row before the shuffle, and units sold are computed in the same pass.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import (
    is_low_stock,
    ratio,
    stock_gap,
    sum_money,
    sum_or_zero,
)
from orderloom.operators.joins import build_bloom_filter_if_large
from orderloom.operators.ordering import numbered
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize

STOCK_COLUMNS = ("inventory_on_hand", "reorder_level")
QUEUE_COLUMNS = (
    *STORE_PRODUCT_KEY,
    "category",
    *STOCK_COLUMNS,
    "recent_units",
    "stock_gap",
)


def latest_order(*columns: Column | str, among: Column | None = None) -> Column:
    """Aggregate a group to a struct of its latest order's date, id and the given columns.

    Ties on date are broken by comparing order ids lexicographically, so R9 is later than R10.
    """
    order = F.struct("order_date", "order_id", *columns)
    return F.max(order if among is None else F.when(among, order))


def reorder_sort_keys() -> list[Column]:
    """Return the queue's ascending sort keys: largest stock gap first, then most units sold."""
    return [-F.col("stock_gap"), -F.col("recent_units"), *map(F.col, STORE_PRODUCT_KEY)]


def latest_snapshot(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each pair's latest order, category and stock reading, plus any extra aggregates."""
    latest = latest_order("category", *STOCK_COLUMNS).alias("latest")
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(latest, *aggregates)
    fields = (
        f"latest.{name}"
        for name in ("order_id", "order_date", "category", *STOCK_COLUMNS)
    )
    return pairs.select(
        *STORE_PRODUCT_KEY, *fields, *pairs.drop(*STORE_PRODUCT_KEY, "latest").columns
    )


def units_sold(orders: DataFrame) -> DataFrame:
    """Sum each pair's units over its full history, which the queue reports as `recent_units`."""
    return orders.groupBy(*STORE_PRODUCT_KEY).agg(_recent_units())


def inventory_position(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest reading, units sold and stock gap for every pair, low on stock or not."""
    pairs = latest_snapshot(orders, _recent_units(), *aggregates)
    return pairs.withColumn("stock_gap", stock_gap())


def filter_queued_pairs(positions: DataFrame) -> DataFrame:
    """Keep the positions at or below their reorder level."""
    return positions.filter(is_low_stock()).select(*QUEUE_COLUMNS)


def find_queued_pairs(orders: DataFrame) -> DataFrame:
    """Compute the `filter_queued_pairs` result from orders in two scans. The first runs eagerly.

    Spark sorts the entire input of `latest_order`. To limit that, sort-free aggregates first find
    the pairs with a low-stock reading on their last day, and only that day's orders are compared.
    """
    low_date = F.max(F.when(is_low_stock(), F.col("order_date"))).alias("low_date")
    last_date = F.max("order_date").alias("order_date")
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(last_date, low_date, _recent_units())
    # A struct join key makes the comparison of its fields null-safe.
    day_key = F.struct(*STORE_PRODUCT_KEY, "order_date").alias("day")
    is_low_on_last_day = F.col("low_date").eqNullSafe(F.col("order_date"))
    candidate_days = materialize(
        pairs.filter(is_low_on_last_day).select(day_key, "recent_units")
    )

    readings = orders.withColumn("day", day_key)
    if (is_candidate := build_bloom_filter_if_large(candidate_days, ["day"])) is None:
        readings = readings.join(F.broadcast(candidate_days), "day", "left_semi")
    else:
        readings = readings.filter(is_candidate)
    latest = readings.groupBy("day").agg(
        latest_order("category", *STOCK_COLUMNS).alias("latest")
    )
    positions = latest.join(candidate_days, "day").select(
        *(f"day.{name}" for name in STORE_PRODUCT_KEY), "latest.*", "recent_units"
    )
    return filter_queued_pairs(positions.withColumn("stock_gap", stock_gap()))


def prioritise(queued_pairs: DataFrame) -> DataFrame:
    """Add a `priority` rank to the queued pairs, most urgent first."""
    return numbered(queued_pairs, "priority", reorder_sort_keys())


def reorder_queue(orders: DataFrame) -> DataFrame:
    """Rank the pairs whose latest reading is low by priority. Earlier low readings are ignored."""
    return prioritise(filter_queued_pairs(inventory_position(orders)))


def filter_by_categories(
    queue: DataFrame, categories: Iterable[str] | None
) -> DataFrame:
    """Filter a ranked queue by category. None keeps all rows; an empty iterable keeps none."""
    return (
        queue
        if categories is None
        else queue.filter(F.col("category").isin(list(categories)))
    )


def max_stock_gap(queue: DataFrame) -> DataFrame:
    """Return one row with the largest stock gap, floored at 1 so it can scale a bar chart."""
    return queue.agg(F.greatest(F.max("stock_gap"), F.lit(1)).alias("max_stock_gap"))


def queue_categories(queue: DataFrame) -> DataFrame:
    """Number the queue's categories lexicographically and add the queue-wide maximum stock gap."""
    categories = queue.groupBy("category").agg(F.max("stock_gap").alias("stock_gap"))
    max_gap = max_stock_gap(categories).scalar().alias("max_stock_gap")
    return numbered(categories, "list_no", ["category"]).select(
        "list_no", "category", max_gap
    )


def low_stock_lines(orders: DataFrame) -> DataFrame:
    """Return every order placed at low stock, even if the product has since been restocked."""
    return orders.filter(is_low_stock()).select(
        "order_id",
        "order_date",
        *STORE_PRODUCT_KEY,
        *STOCK_COLUMNS,
        stock_gap().alias("stock_gap"),
    )


def store_stock_pressure(orders: DataFrame) -> DataFrame:
    """Summarise each store's current shortages, refill cost and historical low-stock orders."""
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(
        latest_order(*STOCK_COLUMNS, "unit_cost").alias("latest"),
        F.count_if(is_low_stock()).alias("low_stock_lines"),
    )
    return (
        pairs.select("store_id", "latest.*", "low_stock_lines")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("products"),
            F.count_if(is_low_stock()).alias("reorder_items"),
            F.count_if(F.col("inventory_on_hand") == 0).alias("out_of_stock_items"),
            sum_money(F.greatest(stock_gap(), F.lit(0)) * F.col("unit_cost")).alias(
                "refill_cost"
            ),
            F.sum("low_stock_lines").alias("low_stock_lines"),
        )
    )


def days_of_cover(
    orders: DataFrame, report_date: datetime.date, period_days: int
) -> DataFrame:
    """Compute each pair's days of cover from its sales rate in the period up to the report date.

    `cover_days` is null for pairs with no sales in the period.
    """
    age_days = F.datediff(F.lit(report_date), "order_date")
    pairs = (
        orders.filter(F.col("order_date") <= report_date)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            latest_order("inventory_on_hand").alias("latest"),
            sum_or_zero(F.when(age_days < period_days, F.col("quantity"))).alias(
                "period_units"
            ),
        )
    )
    stock = F.col("latest.inventory_on_hand")
    return pairs.select(
        *STORE_PRODUCT_KEY,
        F.col("latest.order_date").alias("last_order_date"),
        stock,
        "period_units",
        ratio(stock.cast("bigint") * period_days, F.col("period_units")).alias(
            "cover_days"
        ),
    )


def find_future_dated_readings(
    orders: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Find the pairs whose position comes from an order dated after the report date.

    One mistyped year can mask a pair's valid readings for years. This compares the stock gap used
    by the queue with the gap at the last valid reading, and flags pairs that are wrongly included
    in or excluded from the queue. The `real_*` columns are null if the pair has no earlier order.
    """
    is_valid_date = F.col("order_date") <= report_date
    gap = stock_gap().alias("gap")
    future_readings = materialize(
        orders.filter(~is_valid_date)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(latest_order(gap).alias("shown"))
    )
    # If few pairs are affected, Spark pushes the semi-join below the aggregate.
    valid_readings = (
        orders.filter(is_valid_date)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(latest_order(gap).alias("real"))
    )
    masked_readings = valid_readings.join(
        future_readings, list(STORE_PRODUCT_KEY), "left_semi"
    )
    reported, actual = F.col("shown"), F.col("real")
    return future_readings.join(
        masked_readings, list(STORE_PRODUCT_KEY), "left"
    ).select(
        *STORE_PRODUCT_KEY,
        reported["order_id"].alias("masking_order_id"),
        reported["order_date"].alias("masking_date"),
        reported["gap"].alias("shown_gap"),
        actual["order_date"].alias("real_date"),
        actual["gap"].alias("real_gap"),
        ((reported["gap"] >= 0) != (actual["gap"] >= 0)).alias("misleads_queue"),
    )


def _recent_units() -> Column:
    return F.sum("quantity").alias("recent_units")
