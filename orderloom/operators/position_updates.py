"""Incrementally update inventory positions from changed orders, avoiding a full recompute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import stock_gap
from orderloom.operators.inventory import (
    STOCK_COLUMNS,
    inventory_position,
    latest_order,
)
from orderloom.operators.joins import prefilter_for_join, with_keys
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize

_READING_COLUMNS = ("category", *STOCK_COLUMNS)


def pair_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the latest `added` and `removed` orders and net `units` per store-product pair."""
    changed_orders = added.withColumn("is_added", F.lit(True)).unionByName(
        removed.withColumn("is_added", F.lit(False))
    )
    is_added = F.col("is_added")
    quantity = F.col("quantity")
    return changed_orders.groupBy(*STORE_PRODUCT_KEY).agg(
        latest_order(*_READING_COLUMNS, among=is_added).alias("added"),
        latest_order(among=~is_added).alias("removed"),
        F.sum(F.when(is_added, quantity).otherwise(-quantity)).alias("units"),
    )


def update_positions(
    positions: DataFrame, changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return updated positions for the pairs in `changes`, omitting pairs with no orders left.

    The stored position and the changes are almost always sufficient. An older order only matters
    when a correction removes a pair's latest order and adds none at least as recent. Only those
    pairs are recomputed from `orders`, the table with the changes applied.
    """
    candidates = prefilter_for_join(positions, changes, "store_id")
    stored = candidates.join(changes, list(STORE_PRODUCT_KEY), "left_semi").select(
        *STORE_PRODUCT_KEY,
        F.struct("order_date", "order_id", *_READING_COLUMNS).alias("stored"),
        "recent_units",
    )
    is_superseded = F.col("stored").isNull() | (
        _recency_key("added") >= _recency_key("stored")
    )
    is_removed = _recency_key("removed") == _recency_key("stored")
    latest = F.when(is_superseded, F.col("added")).when(~is_removed, F.col("stored"))
    affected = materialize(
        changes.join(stored, list(STORE_PRODUCT_KEY), "left").select(
            *STORE_PRODUCT_KEY,
            latest.alias("latest"),
            (F.zeroifnull("recent_units") + F.col("units")).alias("recent_units"),
        )
    )

    resolved = affected.filter(F.col("latest").isNotNull()).select(
        *STORE_PRODUCT_KEY, "latest.*", "recent_units"
    )
    resolved = resolved.withColumn("stock_gap", stock_gap())
    keys_to_recompute = materialize(
        affected.filter(F.col("latest").isNull()).select(*STORE_PRODUCT_KEY)
    )
    if keys_to_recompute.isEmpty():
        return resolved
    return resolved.unionByName(
        inventory_position(with_keys(orders, keys_to_recompute, STORE_PRODUCT_KEY))
    )


def _recency_key(order_column: str) -> Column:
    """Return the (date, id) sort key of an order struct. A null order sorts before all others."""
    return F.struct(f"{order_column}.order_date", f"{order_column}.order_id")
