"""Company and store KPIs.

Every KPI derives from six additive totals. Totals can be rolled up, accumulated over loads and
corrected by subtracting replaced orders, so all those jobs share the definitions here. The order
table has one row per order id, so orders are counted without a distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.binding import built_once
from orderloom.functions.measures import (
    is_low_stock,
    margin,
    revenue,
    rounded_mean,
    sum_money,
    sum_or_zero,
)
from orderloom.operators.ordering import numbered
from orderloom.schemas import INTEGER_COLUMNS, MONEY_COLUMNS, TOTAL_MONEY

TOTALS = ("orders", "units", "revenue", "margin", "low_stock_lines", "total_days")
MEASURED_COLUMNS = (*INTEGER_COLUMNS, *MONEY_COLUMNS)
_MONEY_TOTALS = ("revenue", "margin")


@built_once
def order_totals() -> tuple[Column, ...]:
    """Return the aggregate expressions that compute `TOTALS` for a group of orders."""
    return tuple(
        _sum_measure(name, measure) for name, measure in order_contributions().items()
    )


@built_once
def signed_totals() -> tuple[Column, ...]:
    """Like `order_totals`, but subtract orders whose `sign` is -1."""
    is_removed = F.col("sign") < 0
    return tuple(
        _sum_measure(name, F.when(is_removed, -measure).otherwise(measure))
        for name, measure in order_contributions().items()
    )


def roll_up_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up `TOTALS` by the given columns, or to a single row if there are none."""
    return totals.groupBy(*by).agg(
        *(_sum_measure(name, F.col(name)) for name in TOTALS)
    )


def store_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders into `TOTALS` per store."""
    return orders.groupBy("store_id").agg(*order_totals())


def update_store_totals(
    totals: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply added and removed orders to the store totals, dropping stores with no orders left."""
    columns = ("store_id", *MEASURED_COLUMNS)
    signed_orders = added.select(*columns, F.lit(1).alias("sign")).unionByName(
        removed.select(*columns, F.lit(-1).alias("sign"))
    )
    deltas = signed_orders.groupBy("store_id").agg(*signed_totals())
    return roll_up_totals(totals.unionByName(deltas), ["store_id"]).filter(
        F.col("orders") > 0
    )


def kpi_columns() -> list[Column]:
    """Return the expressions that derive the five company KPIs from a row of `TOTALS`."""
    return [
        F.col("orders").alias("order_count"),
        F.col("revenue").cast(TOTAL_MONEY).alias("gross_revenue"),
        F.col("margin").cast(TOTAL_MONEY).alias("gross_margin"),
        F.col("low_stock_lines"),
        _average_days(),
    ]


def store_metrics(totals: DataFrame) -> DataFrame:
    """Derive each store's report metrics from its `TOTALS`."""
    return totals.select(
        "store_id", "orders", "units", "revenue", "margin", _average_days()
    )


def rank_stores(metrics: DataFrame) -> DataFrame:
    """Add `revenue_rank`, ranking stores by descending revenue and breaking ties by store id."""
    return numbered(metrics, "revenue_rank", [-F.col("revenue"), "store_id"])


def with_reject_count(kpis: DataFrame, rejects: DataFrame) -> DataFrame:
    """Add the reject count to the company KPIs to form the report's six headline metrics."""
    renamed = kpis.withColumnRenamed("order_count", "orders")
    return renamed.withColumn("rejected_records", reject_count(rejects).scalar())


def operations_kpis(orders: DataFrame) -> DataFrame:
    """Return one row of company KPIs over all orders, or all zeros for empty input.

    `low_stock_lines` counts every order ever placed at low stock, not the store-product pairs that
    are currently low.
    """
    return orders.agg(*order_totals()).select(*kpi_columns())


def store_performance(orders: DataFrame) -> DataFrame:
    """Rank stores by revenue, with their orders, units, margin and mean fulfillment time."""
    return rank_stores(store_metrics(store_totals(orders)))


def reject_count(rejects: DataFrame) -> DataFrame:
    """Return one row with the reject count across all batches, including records fixed since."""
    return rejects.agg(F.count("*").alias("rejected_records"))


def headline_metrics(orders: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the company KPIs and the number of rejected records in one row."""
    return with_reject_count(operations_kpis(orders), rejects)


def order_contributions() -> dict[str, Column]:
    """Map each of the `TOTALS` to the expression for one order's contribution."""
    return {
        "orders": F.lit(1),
        "units": F.col("quantity"),
        "revenue": revenue(),
        "margin": margin(),
        "low_stock_lines": is_low_stock().cast("int"),
        "total_days": F.col("fulfillment_days"),
    }


def _sum_measure(name: str, measure: Column) -> Column:
    return (
        sum_money(measure) if name in _MONEY_TOTALS else sum_or_zero(measure)
    ).alias(name)


def _average_days() -> Column:
    return rounded_mean(F.col("total_days"), F.col("orders")).alias(
        "average_fulfillment_days"
    )
