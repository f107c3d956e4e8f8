"""Revenue and margin by order, product, store and period.

Orders are aggregated before windowing, so each window partition has one row per day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.calendar import format_month, order_month
from orderloom.functions.measures import (
    as_money,
    cost,
    is_low_stock,
    margin,
    ratio,
    revenue,
    scale_money,
    sum_money,
)
from orderloom.operators.inventory import latest_order
from orderloom.operators.kpis import order_totals
from orderloom.operators.ordering import with_running_sums
from orderloom.schemas import STORE_PRODUCT_KEY
from orderloom.sources.scratch import materialize

ALL = "ALL"

# Approximate number of orders whose products one task can deduplicate in memory.
ORDERS_PER_TASK = 500_000


def line_measures(orders: DataFrame) -> DataFrame:
    """Return the exact revenue and margin of each order."""
    return orders.select(
        "order_id",
        "order_date",
        *STORE_PRODUCT_KEY,
        as_money(revenue()).alias("revenue"),
        as_money(margin()).alias("margin"),
    )


def product_performance(orders: DataFrame) -> DataFrame:
    """Rank products by chain-wide revenue and add their cumulative revenue share."""
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(
        latest_order("category").alias("latest"), *order_totals()
    )
    products = materialize(
        pairs.groupBy("product_id").agg(
            F.max("latest")["category"].alias("category"),
            F.sum("orders").alias("orders"),
            F.count("*").alias("stores"),
            *(F.sum(name).alias(name) for name in ("units", "revenue", "margin")),
        )
    )
    ranked = with_running_sums(
        products,
        {"revenue_rank": F.lit(1), "revenue_so_far": F.col("revenue")},
        [-F.col("revenue"), "product_id"],
    )
    share = ratio(F.col("revenue_so_far"), products.agg(F.sum("revenue")).scalar())
    return ranked.select(
        "revenue_rank", *products.columns, share.alias("cumulative_share")
    )


def revenue_margin_cube(orders: DataFrame) -> DataFrame:
    """Compute totals for every combination of store, category and month, with 'ALL' in subtotals.

    `rolled_up` is the grouping bitmask (4, 2 and 1 respectively), which distinguishes a subtotal
    from a literal 'ALL'. Sums and distinct product counts are pre-aggregated and cubed separately,
    so the cube expands either few rows or narrow ones.
    """
    dimensions = ("store_id", "category", "order_month")
    with_month = orders.withColumn("order_month", order_month())
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    sums = [
        F.sum(name).alias(name) for name in ("orders", "units", "revenue", "margin")
    ]
    totals = (
        with_month.groupBy(*dimensions)
        .agg(*order_totals())
        .cube(*dimensions)
        .agg(grouping_id, *sums)
    )
    return (
        totals.unionByName(
            _count_distinct_products(with_month), allowMissingColumns=True
        )
        .groupBy("rolled_up", *dimensions)
        .agg(sums[0], F.sum("products").alias("products"), *sums[1:])
        .withColumn("order_month", format_month(F.col("order_month")))
        .fillna(ALL, dimensions)
    )


def _count_distinct_products(orders: DataFrame) -> DataFrame:
    """Count the distinct `products` in each cell of the cube.

    Rows (one per category and month) are partitioned by product and store, or by product for the
    whole chain. Each task expands and deduplicates its cells locally, so only counts are shuffled
    afterwards. The partition count scales with the order count to keep task size bounded.
    """
    key_columns = ("product_id", "category", "order_month")
    store_products = (
        orders.select("store_id", *key_columns).distinct().withColumn("scope", F.lit(0))
    )
    chain_products = (
        orders.select(*key_columns).distinct().withColumn("scope", F.lit(4))
    )
    min_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (
        F.struct(
            F.lit(level).alias("level"),
            F.when(F.lit(not level & 2), F.col("category")).alias("category"),
            F.when(F.lit(not level & 1), F.col("order_month")).alias("order_month"),
        )
        for level in range(4)
    )
    grouping_id = (F.col("scope") + F.col("level")).alias("rolled_up")
    return (
        store_products.unionByName(chain_products, allowMissingColumns=True)
        .repartition(
            max(min_partitions, orders.count() // ORDERS_PER_TASK),
            "scope",
            *STORE_PRODUCT_KEY,
        )
        .select("scope", *STORE_PRODUCT_KEY, F.inline(F.array(*cells)))
        .distinct()
        .groupBy(grouping_id, "store_id", "category", "order_month")
        .agg(F.count("product_id").alias("products"))
    )


def monthly_store_trend(orders: DataFrame) -> DataFrame:
    """Return monthly store totals with prior-month, prior-year and year-to-date revenue."""
    monthly = orders.groupBy("store_id", order_month().alias("order_month")).agg(
        *order_totals()
    )
    month_index = F.year("order_month") * 12 + F.month("order_month")
    store_window = Window.partitionBy("store_id").orderBy(month_index)
    ytd_window = Window.partitionBy("store_id", F.year("order_month")).orderBy(
        "order_month"
    )
    return monthly.select(
        "store_id",
        "order_month",
        "revenue",
        "margin",
        F.sum("revenue")
        .over(store_window.rangeBetween(-1, -1))
        .alias("previous_month_revenue"),
        F.sum("revenue")
        .over(store_window.rangeBetween(-12, -12))
        .alias("previous_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("year_to_date_revenue"),
    )


def rolling_store_kpis(orders: DataFrame, days: int) -> DataFrame:
    """Compute KPIs per store and trading day over the trailing `days` calendar days, inclusive."""
    daily = orders.groupBy("store_id", "order_date").agg(*order_totals())
    rolling_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    kpi_columns = ("orders", "revenue", "margin", "low_stock_lines")
    rolling_totals = daily.withColumns(
        {
            name: F.sum(name).over(rolling_window)
            for name in (*kpi_columns, "total_days")
        }
    )
    mean_days = ratio(F.col("total_days"), F.col("orders")).alias(
        "mean_fulfillment_days"
    )
    return rolling_totals.select("store_id", "order_date", *kpi_columns, mean_days)


def top_products_per_store(orders: DataFrame, count: int) -> DataFrame:
    """Return each store's top `count` products by revenue, flagged if they need reordering.

    Spark also applies the rank limit before the window's shuffle, so few rows are shuffled.
    """
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(
        latest_order(is_low_stock().alias("is_low"))["is_low"].alias("needs_reorder"),
        *order_totals(),
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    return pairs.select(
        "store_id",
        F.row_number().over(rank_window).alias("product_rank"),
        "product_id",
        "units",
        "revenue",
        "needs_reorder",
    ).filter(F.col("product_rank") <= count)


def below_cost_sales(orders: DataFrame) -> DataFrame:
    """Return store-product pairs with below-cost sales, including their losses and net margin."""
    is_loss = (F.col("quantity") > 0) & (F.col("unit_price") < F.col("unit_cost"))
    pairs = orders.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count_if(is_loss).alias("loss_orders"),
        F.sum(F.when(is_loss, F.col("quantity"))).alias("loss_units"),
        sum_money(F.when(is_loss, margin())).alias("loss_margin"),
        sum_money(margin()).alias("net_margin"),
    )
    return pairs.filter(F.col("loss_orders") > 0)


def margin_bridge(orders: DataFrame) -> DataFrame:
    """Split each product's year-over-year margin change into price, cost and volume effects.

    The prior year is scaled to the current year's units. The remaining differences in revenue and
    cost are the price and cost effects, and the residual is the volume effect.
    """
    yearly = (
        orders.groupBy("product_id", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(revenue()).alias("revenue"),
            F.sum(cost()).alias("cost"),
        )
        .filter(F.col("units") > 0)
    )
    prior_year_window = (
        Window.partitionBy("product_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    with_prior_year = yearly.withColumn(
        "before", F.first(F.struct("units", "revenue", "cost")).over(prior_year_window)
    ).filter(F.col("before").isNotNull())

    prior_year = F.col("before")
    scaled_revenue, scaled_cost = (
        scale_money(prior_year[name], F.col("units"), prior_year["units"])
        for name in ("revenue", "cost")
    )
    margin_change = (F.col("revenue") - F.col("cost")) - (
        prior_year["revenue"] - prior_year["cost"]
    )
    effects = with_prior_year.select(
        "product_id",
        "order_year",
        as_money(margin_change).alias("margin_change"),
        as_money(F.col("revenue") - scaled_revenue).alias("price_effect"),
        as_money(scaled_cost - F.col("cost")).alias("cost_effect"),
    )
    residual = F.col("margin_change") - F.col("price_effect") - F.col("cost_effect")
    return effects.withColumn("volume_effect", as_money(residual))


def product_category_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product categories from each product's last order per day."""
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    daily = orders.groupBy("product_id", F.col("order_date").alias("valid_from")).agg(
        F.max_by("category", "order_id").alias("category")
    )
    is_unchanged = F.col("category").eqNullSafe(F.lag("category").over(product_window))
    changes = daily.withColumn("unchanged", is_unchanged).filter(~F.col("unchanged"))
    valid_to = F.lead("valid_from").over(product_window).alias("valid_to")
    return changes.select("product_id", "valid_from", valid_to, "category")
