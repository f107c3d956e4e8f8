"""Stock history reconstructed from the inventory readings recorded on orders.

Orders are first aggregated to one row per store-product pair and day or month. Window partition
size is therefore bounded by the number of calendar days, regardless of order volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.measures import as_money, is_low_stock, stock_gap
from orderloom.operators.inventory import STOCK_COLUMNS, latest_order
from orderloom.schemas import STORE_PRODUCT_KEY


def pair_window() -> WindowSpec:
    """Return a window partitioned by store and product, ordered by order date."""
    return Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("order_date")


def daily_readings(orders: DataFrame) -> DataFrame:
    """Return the last stock reading and `day_units` sold per store, product and order date."""
    return (
        orders.groupBy(*STORE_PRODUCT_KEY, "order_date")
        .agg(
            latest_order(*STOCK_COLUMNS).alias("last"),
            F.sum("quantity").alias("day_units"),
        )
        .select(
            *STORE_PRODUCT_KEY,
            "order_date",
            *(f"last.{name}" for name in STOCK_COLUMNS),
            "day_units",
        )
    )


def low_stock_periods(orders: DataFrame) -> DataFrame:
    """Find each pair's periods of consecutive low readings. Open periods have no recovery date."""
    readings = daily_readings(orders).withColumns(
        {
            # Gaps and islands: consecutive low readings share a running count of non-low readings.
            "spell": F.count_if(~is_low_stock()).over(pair_window()),
            "next_date": F.lead("order_date").over(pair_window()),
        }
    )
    start_date = F.min("order_date")
    recovered_date = F.max_by("next_date", "order_date")
    return (
        readings.filter(is_low_stock())
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            start_date.alias("start_date"),
            recovered_date.alias("recovered_date"),
            F.datediff(recovered_date, start_date).alias("spell_days"),
            F.count("*").alias("readings"),
            F.max(stock_gap()).alias("max_stock_gap"),
        )
        .drop("spell")
    )


def restock_events(orders: DataFrame) -> DataFrame:
    """Infer store deliveries from increases between consecutive daily stock readings."""
    with_previous = daily_readings(orders).select(
        *STORE_PRODUCT_KEY,
        "order_date",
        F.lag("order_date").over(pair_window()).alias("previous_date"),
        F.lag("inventory_on_hand").over(pair_window()).alias("stock_before"),
        F.col("inventory_on_hand").alias("stock_after"),
        F.col("day_units").alias("implied_units"),
        F.lag(is_low_stock()).over(pair_window()).alias("was_low"),
    )
    delta = F.col("stock_after") - F.col("stock_before")
    return with_previous.filter(delta > 0).withColumn(
        "implied_units", delta + F.col("implied_units")
    )


def month_end_stock_value(orders: DataFrame) -> DataFrame:
    """Return each store's stock at the end of every trading month, forward-filling readings.

    Forward-filling every store-product pair would multiply the row count. Instead, each pair emits
    a delta only for months with a reading, and the deltas are summed cumulatively per store.
    """
    month_end = F.last_day("order_date").alias("month_end")
    stock = F.col("inventory_on_hand")
    metrics = {
        "products": F.lit(1),
        "stock_units": stock,
        "stock_value": stock * F.col("unit_cost"),
        "reorder_items": is_low_stock().cast("int"),
    }
    pair_month_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("month_end")
    deltas = (
        orders.groupBy(*STORE_PRODUCT_KEY, month_end)
        .agg(latest_order(*STOCK_COLUMNS, "unit_cost").alias("last"))
        .select(*STORE_PRODUCT_KEY, "month_end", "last.*")
        .withColumns(metrics)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(pair_month_window)
                for name in metrics
            }
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("month_end")
    store_totals = deltas.groupBy("store_id", "month_end").agg(
        *(F.sum(F.sum(name)).over(store_window).alias(name) for name in metrics),
        F.lead("month_end").over(store_window).alias("next_change"),
    )

    # Forward-fill each store's totals across trading months until its next change.
    trading_months = orders.select(month_end).distinct()
    months = trading_months.agg(F.sort_array(F.collect_list("month_end"))).scalar()
    start_pos = F.array_position("months", F.col("month_end"))
    stop_pos = F.coalesce(
        F.array_position("months", F.col("next_change")), F.size("months") + 1
    )
    return (
        store_totals.withColumn("months", months)
        .withColumn(
            "held",
            F.slice(
                "months", start_pos.cast("int"), (stop_pos - start_pos).cast("int")
            ),
        )
        .select("store_id", F.explode("held").alias("month_end"), *metrics)
        .withColumn("stock_value", as_money(F.col("stock_value")))
    )
