"""Stock positions and their history."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import inventory, stock_history, transfers
from orderloom.sources.tables import fact_orders


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock reading for each store and product."""
    return inventory.latest_snapshot(fact_orders(spark, data_dir))


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold per store and product."""
    return inventory.units_sold(fact_orders(spark, data_dir))


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, units sold and stock gap per store and product, regardless of stock level."""
    return inventory.inventory_position(fact_orders(spark, data_dir))


def low_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed while stock was at or below the reorder level."""
    return inventory.low_stock_lines(fact_orders(spark, data_dir))


def store_stock_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's current shortages with its low-stock history."""
    return inventory.store_stock_pressure(fact_orders(spark, data_dir))


def days_of_cover(
    spark: SparkSession,
    data_dir: str,
    report_date: datetime.date,
    period_days: int = 28,
) -> DataFrame:
    """Estimate the days of stock remaining per store and product at the recent sales rate."""
    return inventory.days_of_cover(
        fact_orders(spark, data_dir), report_date, period_days
    )


def masked_stock_readings(
    spark: SparkSession, data_dir: str, report_date: datetime.date
) -> DataFrame:
    """Find stock positions whose updates are masked by an incorrectly future-dated order."""
    return inventory.find_future_dated_readings(
        fact_orders(spark, data_dir), report_date
    )


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous low-stock periods for each store and product."""
    return stock_history.low_stock_periods(fact_orders(spark, data_dir))


def restock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer store restocks from increases in the stock readings."""
    return stock_history.restock_events(fact_orders(spark, data_dir))


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's stock value at every month end."""
    return stock_history.month_end_stock_value(fact_orders(spark, data_dir))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers between stores to clear the reorder queue as far as surplus stock allows."""
    return transfers.stock_transfer_plan(inventory_position(spark, data_dir))
