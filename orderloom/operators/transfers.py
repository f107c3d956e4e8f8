"""Inter-store transfers that fill the reorder queue from surplus stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.measures import is_low_stock


def stock_transfer_plan(positions: DataFrame) -> DataFrame:
    """Compute the units of each product to transfer between stores from inventory positions.

    A queued store's demand is the quantity needed to exceed its reorder level. Other stores supply
    what they can while staying above theirs. Demand is met in queue order, largest surplus first.

    Cumulative sums map a product's demand and supply to two sets of intervals on the same axis.
    Each segment between adjacent endpoints is one transfer, which avoids cross-joining sources and
    destinations. The windows share one shuffle, and each partition has at most one row per store.
    """
    gap = F.col("stock_gap").cast("bigint")
    stores = positions.select(
        "product_id",
        "store_id",
        is_low_stock().alias("takes"),
        F.abs(gap + 1).alias("amount"),
        F.when(is_low_stock(), F.col("recent_units")).alias("sales_if_taking"),
    ).filter(F.col("amount") > 0)

    priority_window = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("amount"), F.desc("sales_if_taking"), "store_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_dest = F.col("takes")
    demand, supply = (
        F.sum(F.when(c, F.col("amount"))).over(priority_window)
        for c in (is_dest, ~is_dest)
    )
    endpoints = stores.withColumn("end", F.when(is_dest, demand).otherwise(supply))

    # In descending order, the segment below an endpoint uses the last source and destination seen.
    endpoint_window = Window.partitionBy("product_id").orderBy(F.desc("end"), "takes")
    source, dest = (
        F.last(F.when(c, F.col("store_id")), True) for c in (~is_dest, is_dest)
    )
    transfers = endpoints.select(
        "product_id",
        source.over(endpoint_window).alias("from_store_id"),
        dest.over(endpoint_window).alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0).over(endpoint_window)).alias("units"),
    )
    return transfers.dropna().filter(F.col("units") > 0)
