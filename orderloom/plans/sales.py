"""Revenue, margin and fulfillment metrics for the stored orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import fulfillment, sales, sketches
from orderloom.plans.sandbox import empty_location
from orderloom.sources.snapshots import publish_dataset
from orderloom.sources.tables import fact_orders

PERCENTILES = (50, 90, 99)


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact revenue and margin of each order."""
    return sales.line_measures(fact_orders(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and include the revenue share of the top products."""
    return sales.product_performance(fact_orders(spark, data_dir))


def revenue_margin_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals and subtotals by store, category and month, and read them back."""
    cube = sales.revenue_margin_cube(fact_orders(spark, data_dir))
    return publish_dataset(empty_location(spark), "revenue_margin_cube", cube)


def monthly_store_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's month-over-month and year-over-year trend."""
    return sales.monthly_store_trend(fact_orders(spark, data_dir))


def rolling_store_kpis(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compute each store's KPIs over a trailing window for every trading day."""
    return sales.rolling_store_kpis(fact_orders(spark, data_dir), days)


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each store's top-earning products and flag those that need reordering."""
    return sales.top_products_per_store(fact_orders(spark, data_dir), count)


def below_cost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where products were sold below cost and whether they remain profitable there."""
    return sales.below_cost_sales(fact_orders(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year margin change into price, cost and volume effects."""
    return sales.margin_bridge(fact_orders(spark, data_dir))


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category assignments over time."""
    return sales.product_category_history(fact_orders(spark, data_dir))


def fulfillment_percentiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute fulfillment time percentiles per store and month."""
    return fulfillment.fulfillment_percentiles(
        fact_orders(spark, data_dir), percentiles
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly product sketches per store and use them to estimate distinct product counts."""
    monthly_sketches = sketches.monthly_assortment_sketches(
        fact_orders(spark, data_dir)
    )
    return sketches.assortment_counts(
        publish_dataset(empty_location(spark), "assortments", monthly_sketches)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per category."""
    return sketches.order_value_quantiles(fact_orders(spark, data_dir), percentiles)


def approx_busiest_pairs(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: store-product pairs that account for a large share of all orders."""
    return sketches.busiest_pairs(fact_orders(spark, data_dir), share)
