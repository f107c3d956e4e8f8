"""Dry-run analysis of how pending loads affect the stored metrics. No table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import order_month, received_date
from orderloom.functions.measures import as_money, ratio, revenue, stock_gap, sum_money
from orderloom.operators.inventory import latest_order
from orderloom.operators.order_history import (
    is_correction,
    is_update,
    order_states,
    revenue_change,
    with_previous_state,
)
from orderloom.operators.ordering import with_running_sums
from orderloom.operators.upsert import latest_updates, find_new_orders
from orderloom.operators.validation import is_accepted, load_counts
from orderloom.schemas import ORDER_COLUMNS, STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize


def load_reconciliation(
    loads: DataFrame, validated: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile each listed load's rows into rejected, inserted, updated and unchanged counts."""
    load_rows = materialize(validated.join(loads, "load_id", "left_semi"))
    states = order_states(
        orders, load_rows.filter(is_accepted()).select("load_id", *ORDER_COLUMNS)
    )
    is_new = F.col("previous").isNull()
    upsert_stats = (
        with_previous_state(states)
        .filter(is_update())
        .groupBy("load_id")
        .agg(
            F.count_if(is_new).alias("inserted"),
            F.count_if(is_correction()).alias("updated"),
            F.count_if(~is_new & ~is_correction()).alias("unchanged"),
            F.sum(revenue_change()).alias("revenue_change"),
        )
    )
    count_columns = ("source_rows", "rejected", "inserted", "updated", "unchanged")
    revenue_delta = as_money(F.col("revenue_change")).alias("revenue_change")
    return (
        loads.join(load_counts(load_rows), "load_id", "left")
        .join(upsert_stats, "load_id", "left")
        .select("load_id", "batch_id", *count_columns, revenue_delta)
        .fillna(0, count_columns)
    )


def revenue_restatement(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each store's monthly revenue before and after the updates.

    The difference is split into new orders and corrections. An updated order gets one entry for its
    stored row and one for its latest update, so a date change can move revenue between months. The
    stored orders are scanned once.
    """
    entry = F.struct(
        "store_id", order_month().alias("order_month"), revenue().alias("amount")
    )
    stored = orders.select("order_id", entry.alias("stored"))
    incoming = latest_updates(updates).select("order_id", entry.alias("incoming"))

    def tag_entry(source: str, kind: str) -> Column:
        return F.col(source).withField("kind", F.lit(kind))

    stored_entries = F.when(
        F.col("incoming").isNull(), F.array(tag_entry("stored", "kept"))
    ).otherwise(
        F.array(tag_entry("stored", "replaced"), tag_entry("incoming", "replacement"))
    )
    entries = (
        stored.join(incoming, "order_id", "left")
        .select(F.inline(stored_entries))
        .unionByName(
            incoming.select(F.inline(F.array(tag_entry("incoming", "delivered"))))
        )
    )
    retained_sum, replaced_sum, replacement_sum, incoming_sum = (
        sum_money(F.when(F.col("kind") == kind, F.col("amount")))
        for kind in ("kept", "replaced", "replacement", "delivered")
    )
    return entries.groupBy("store_id", "order_month").agg(
        as_money(retained_sum + replaced_sum).alias("revenue_before"),
        as_money(incoming_sum - replacement_sum).alias("new_order_revenue"),
        as_money(replacement_sum - replaced_sum).alias("correction_revenue"),
        as_money(retained_sum + incoming_sum).alias("revenue_after"),
    )


def reorder_queue_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return store-product pairs that enter or leave the reorder queue, or whose gap in it changes.

    The queues before and after the updates are computed in a single aggregation, over rows flagged
    with the snapshots they belong to.
    """
    incoming = latest_updates(updates)
    columns = (*STORE_PRODUCT_KEY, "order_date", "order_id", stock_gap().alias("gap"))
    stored_gaps = orders.join(
        incoming.select("order_id", "load_id"), "order_id", "left"
    ).select(
        *columns, F.lit(True).alias("before"), F.col("load_id").isNull().alias("after")
    )
    incoming_gaps = incoming.select(
        *columns, F.lit(False).alias("before"), F.lit(True).alias("after")
    )

    def queued_gap(snapshot: str) -> Column:
        gap = latest_order("gap", among=F.col(snapshot))["gap"]
        return F.when(gap >= 0, gap).alias(f"gap_{snapshot}")

    pair_gaps = (
        stored_gaps.unionByName(incoming_gaps)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(queued_gap("before"), queued_gap("after"))
    )
    before = F.col("gap_before")
    after = F.col("gap_after")
    change_type = (
        F.when(before.isNull(), "entered")
        .when(after.isNull(), "left")
        .otherwise("changed")
    )
    return pair_gaps.filter(~before.eqNullSafe(after)).select(
        *STORE_PRODUCT_KEY, change_type.alias("change_type"), before, after
    )


def late_arrival_profile(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize new orders by days from order date to first arrival, with the cumulative share."""
    arrival = F.struct(
        F.datediff(received_date(), "order_date").alias("lag_days"),
        "quantity",
        "unit_price",
    )
    first_arrivals = updates.groupBy("order_id").agg(
        F.min_by(arrival, "load_id").alias("first")
    )
    new_order_arrivals = find_new_orders(first_arrivals, orders).select("first.*")
    lag_histogram = materialize(
        new_order_arrivals.groupBy("lag_days").agg(
            F.count("*").alias("orders"), sum_money(revenue()).alias("revenue")
        )
    )
    cumulative_share = ratio(
        F.col("arrived"), lag_histogram.agg(F.sum("orders")).scalar()
    )
    return with_running_sums(
        lag_histogram, {"arrived": F.col("orders")}, ["lag_days"]
    ).select(*lag_histogram.columns, cumulative_share.alias("cumulative_share"))
