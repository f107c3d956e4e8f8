"""Distribution of fulfillment times, complementing the mean reported in the KPIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import order_month


def fulfillment_percentiles(orders: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact nearest-rank percentiles of fulfillment days per store and month.

    Uses a histogram with one row per distinct number of days, which avoids sorting or collecting
    each group's orders.
    """
    group_cols = ("store_id", "order_month")
    histogram = (
        orders.withColumn("order_month", order_month())
        .groupBy(*group_cols, "fulfillment_days")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("fulfillment_days")),
            "orders": F.sum("count").over(group_window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = F.col("reached") * 100 >= F.col("orders") * percentile
        return F.min(F.when(reaches_rank, F.col("fulfillment_days"))).alias(
            f"p{percentile}_days"
        )

    return cumulative.groupBy(*group_cols, "orders").agg(
        *map(compute_percentile, percentiles),
        F.max("fulfillment_days").alias("max_days"),
    )
