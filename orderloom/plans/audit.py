"""Audit queries that trace stored metrics to the loads that produced or will change them."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.calendar import received_date
from orderloom.operators import (
    load_groups,
    load_impact,
    order_history,
    rejects,
    sketches,
)
from orderloom.operators.validation import check_rows
from orderloom.plans.sandbox import empty_location
from orderloom.sources import tables
from orderloom.sources.snapshots import publish_dataset


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source batch's current contribution to the stored orders and rejects."""
    return rejects.batch_lineage(*tables.read_stored_tables(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's rows as rejected, inserted, updated or unchanged."""
    return load_impact.load_reconciliation(
        tables.order_loads(spark, data_dir),
        check_rows(tables.order_rows(spark, data_dir)),
        tables.fact_orders(spark, data_dir),
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company KPIs after each pending load."""
    return order_history.kpi_history(*_read_orders_and_updates(spark, data_dir))


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes that each load makes to each order."""
    return order_history.order_change_log(*_read_orders_and_updates(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full version history of every order and read it back."""
    versions = order_history.order_versions(*_read_orders_and_updates(spark, data_dir))
    return publish_dataset(empty_location(spark), "order_versions", versions)


def orders_as_of_load(
    spark: SparkSession,
    data_dir: str,
    load_id: int | None = None,
    received_before: datetime.date | None = None,
) -> DataFrame:
    """Return the orders as of `load_id`, or the last load with a row before `received_before`."""
    if (load_id is None) == (received_before is None):
        raise ValueError("Give either a load id or a day")
    if received_before is not None:
        prior_updates = tables.order_updates(spark, data_dir).filter(
            received_date() < received_before
        )
        (load_id,) = prior_updates.agg(F.max("load_id")).first()
    return order_history.orders_as_of(order_version_history(spark, data_dir), load_id)


def reverted_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that are reverted by a later load."""
    return order_history.reverted_corrections(
        *_read_orders_and_updates(spark, data_dir)
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving orders and corrections change each store's monthly revenue."""
    return load_impact.revenue_restatement(*_read_orders_and_updates(spark, data_dir))


def reorder_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder queue items that pending loads add, remove or reprioritize."""
    return load_impact.reorder_queue_changes(*_read_orders_and_updates(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of new orders, in days."""
    return load_impact.late_arrival_profile(*_read_orders_and_updates(spark, data_dir))


def approx_update_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pending orders would overwrite stored orders, per month."""
    return sketches.update_overlap(*_read_orders_and_updates(spark, data_dir))


def overlapping_load_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loads that share orders. Separate groups can be reloaded independently."""
    return load_groups.overlapping_load_groups(tables.order_updates(spark, data_dir))


def _read_orders_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.fact_orders(spark, data_dir), tables.order_updates(spark, data_dir)
