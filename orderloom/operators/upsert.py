"""Upsert logic for applying a sequence of loads to the order and reject tables.

Updates are typed orders with a `batch_id` and a `load_id`. Loads are ordered by ascending load id,
and rows with the same load id and order id are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    join_summary,
    prefilter_for_join,
    with_keys,
    without_keys,
)
from orderloom.schemas import VALUE_COLUMNS
from orderloom.sources.scratch import materialize


def latest_updates(updates: DataFrame, needs_dedup: Column | None = None) -> DataFrame:
    """Return each order's update from its latest load, regardless of order date or arrival time.

    `needs_dedup` is a predicate on the order id that must be true for all ids with multiple
    updates; false positives are allowed. If given, other rows are neither sorted nor shuffled.
    """
    latest_row = F.max_by(F.struct("load_id", "batch_id", *VALUE_COLUMNS), "load_id")
    # A join on the id would infer this filter. Making it explicit lets all consumers reuse one shuffle.
    with_id = updates.filter(F.col("order_id").isNotNull())
    candidates = with_id if needs_dedup is None else with_id.filter(needs_dedup)
    latest = (
        candidates.groupBy("order_id")
        .agg(latest_row.alias("last"))
        .select("order_id", "last.*")
    )
    if needs_dedup is None:
        return latest
    return with_id.filter(~needs_dedup).select(*latest.columns).union(latest)


def filter_stale_updates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming rows whose order is in `existing` with an equal or greater `load_id`.

    Both filters are pushed down to the scan: on-time rows skip all old files, and a small set of
    late-arriving rows skips the files of unrelated orders.
    """
    recent = existing.filter(
        F.col("load_id") >= incoming.agg(F.min("load_id")).scalar()
    )
    matched = matched_orders(prefilter_for_join(recent, incoming, "order_id"), incoming)
    max_load_ids = matched.groupBy("order_id").agg(
        F.max("load_id").alias("seen_load_id")
    )
    is_newer = F.coalesce(F.col("load_id") > F.col("seen_load_id"), F.lit(True))
    return (
        incoming.join(max_load_ids, "order_id", "left")
        .filter(is_newer)
        .drop("seen_load_id")
    )


def matched_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the stored orders that have a matching update."""
    return with_keys(orders, updates, ["order_id"])


def retained_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the stored orders that have no matching update."""
    return without_keys(orders, updates, ["order_id"])


def find_new_orders(incoming: DataFrame, orders: DataFrame) -> DataFrame:
    """Return incoming rows whose order id is not in the order table. Incoming ids must be unique.

    A direct anti-join would shuffle every stored id. A semi-join first lets Spark broadcast the
    incoming ids instead, if their measured size is small enough.
    """
    incoming = materialize(incoming)
    return incoming.join(
        orders.join(incoming, "order_id", "left_semi"), "order_id", "left_anti"
    )


def latest_loads(loads: DataFrame) -> DataFrame:
    """Return the latest `load_id` for each `batch_id`."""
    return loads.groupBy("batch_id").agg(F.max("load_id").alias("load_id"))


def latest_rejects(rejected: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the rejects from each batch's latest load, so resent files don't duplicate them.

    Rejected rows whose load is not in `loads` are excluded.
    """
    reject_records = rejected.select("load_id", "order_id", "reasons")
    return join_summary(reject_records, latest_loads(loads), ["load_id"]).select(
        "batch_id", "order_id", "reasons"
    )
