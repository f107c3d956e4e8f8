"""Data quality checks for raw rows and stored orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import plausibility, profiling, rejects, validation
from orderloom.schemas import (
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    TEXT_COLUMNS,
)
from orderloom.sources.tables import (
    fact_orders,
    order_loads,
    order_rows,
    quality_rejects,
    read_stored_tables,
)

_ROW_KEY = ("load_id", "line_no")


def parse_order_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the cells of each raw row. Invalid dates and numbers become null."""
    return validation.parse_cells(order_rows(spark, data_dir)).select(
        *_ROW_KEY, *ORDER_COLUMNS
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's reject reason codes, as a dry run before loading."""
    accepted = validation.is_accepted().alias("accepted")
    return _read_checked_rows(spark, data_dir).select(
        *_ROW_KEY, "order_id", "reasons", accepted
    )


def malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that have more cells than their header."""
    trimmed_rows = validation.trim_cells(order_rows(spark, data_dir), ["order_id"])
    return trimmed_rows.filter(F.col("has_extra_cells")).select(*_ROW_KEY, "order_id")


def missing_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank order id, store, product and category cells."""
    return _find_violations(spark, data_dir, TEXT_COLUMNS).drop("bad_value")


def bad_date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates that are not valid ISO calendar dates."""
    return _find_violations(spark, data_dir, ["order_date"])


def bad_integer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit and day counts that are malformed, negative or too large."""
    return _find_violations(spark, data_dir, INTEGER_COLUMNS)


def bad_money_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices and costs that are malformed, negative or too large."""
    return _find_violations(spark, data_dir, MONEY_COLUMNS)


def repeated_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all raw rows whose order id is duplicated within their load."""
    duplicate_rows = validation.find_rows_with_duplicate_id(order_rows(spark, data_dir))
    return duplicate_rows.select(*_ROW_KEY, "order_id")


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify order ids repeated within a load as exact duplicates or conflicting versions."""
    return profiling.duplicate_order_ids(order_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing, blank, padded and invalid values."""
    return profiling.column_profile(order_rows(spark, data_dir))


def top_bad_values(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent invalid values for each date and numeric validation rule."""
    return profiling.top_bad_values(order_rows(spark, data_dir), count)


def sender_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's weekly volume and reject rate."""
    loads = order_loads(spark, data_dir)
    return rejects.sender_quality_trend(loads, _read_checked_rows(spark, data_dir))


def rejects_as_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows with their source and raw values, for sending back to the sender."""
    return rejects.get_raw_rejects(
        order_rows(spark, data_dir), order_loads(spark, data_dir)
    )


def reject_time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each order's rejection to its acceptance in a later load."""
    return rejects.reject_time_to_fix(
        _read_checked_rows(spark, data_dir), order_loads(spark, data_dir)
    )


def revenue_held_in_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store revenue missing from the KPIs because the orders were never accepted."""
    orders = fact_orders(spark, data_dir)
    return rejects.revenue_held_in_rejects(_read_checked_rows(spark, data_dir), orders)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rejects by reason code."""
    return rejects.reject_reason_counts(quality_rejects(spark, data_dir))


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected orders that were never loaded into the order table."""
    orders, stored_rejects = read_stored_tables(spark, data_dir)
    return rejects.unresolved_rejects(stored_rejects, orders)


def reject_review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of the stored rejects, stratified by reason code."""
    return rejects.reject_review_sample(quality_rejects(spark, data_dir), size, seed)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores, products and categories whose metrics are split across spelling variants."""
    return plausibility.key_spelling_variants(fact_orders(spark, data_dir))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate sales recorded under different order ids."""
    return plausibility.find_duplicate_orders(fact_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find orders whose price is valid but far from their product's median."""
    return plausibility.find_price_outliers(fact_orders(spark, data_dir), factor)


def _read_checked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_rows(order_rows(spark, data_dir))


def _find_violations(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return validation.cell_violations(order_rows(spark, data_dir), columns)
