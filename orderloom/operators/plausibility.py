"""Data quality checks for stored orders that passed validation but still distort the metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import as_money, revenue
from orderloom.functions.text import normalize_spelling
from orderloom.operators.joins import join_summary
from orderloom.operators.ordering import with_running_sums
from orderloom.schemas import VALUE_COLUMNS
from orderloom.sources.scratch import materialize

_SPELLING_CHECK_COLUMNS = ["store_id", "product_id", "category"]


def key_spelling_variants(orders: DataFrame) -> DataFrame:
    """List spelling variants of stores, products and categories, with the most frequent of each."""
    spellings = materialize(
        orders.unpivot([], _SPELLING_CHECK_COLUMNS, "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("orders"))
        .withColumn("folded", normalize_spelling(F.col("spelling")))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("orders"), "spelling"))
    variant_groups = (
        spellings.groupBy("column_name", "folded")
        .agg(F.count("*").alias("spellings"), most_frequent.alias("usual_spelling"))
        .filter(F.col("spellings") > 1)
    )
    return join_summary(spellings, variant_groups, ["column_name", "folded"]).select(
        "column_name", "spelling", "usual_spelling", "orders"
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find orders that duplicate another except for the id, each with its group's smallest id.

    The first pass shuffles only a hash per order. Only orders with a repeated hash are compared in
    full, and each is matched to its group's original rather than to every other member.
    """
    hashed = orders.select(
        "order_id", *VALUE_COLUMNS, F.xxhash64(*VALUE_COLUMNS).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = materialize(
        hashed.join(duplicate_hashes, "hash", "left_semi").drop("hash")
    )
    groups = candidates.groupBy(*VALUE_COLUMNS).agg(
        F.min("order_id").alias("original_order_id"), F.count("*").alias("group_size")
    )
    return (
        join_summary(candidates, groups, VALUE_COLUMNS)
        .filter(F.col("order_id") != F.col("original_order_id"))
        .select(
            "order_id",
            "original_order_id",
            "group_size",
            as_money(revenue()).alias("revenue"),
        )
    )


def median_prices(orders: DataFrame) -> DataFrame:
    """Compute each product's exact median unit price, using the lower median for even counts."""
    histogram = materialize(orders.groupBy("product_id", "unit_price").count())
    cumulative = with_running_sums(
        histogram, {"reached": F.col("count")}, ["unit_price"], by=["product_id"]
    )
    median_ranks = histogram.groupBy("product_id").agg(
        F.shiftright(F.sum("count") + 1, 1).alias("middle")
    )
    is_median = F.col("middle").between(
        F.col("reached") - F.col("count") + 1, F.col("reached")
    )
    return (
        join_summary(cumulative, median_ranks, ["product_id"])
        .filter(is_median)
        .select("product_id", F.col("unit_price").alias("median_price"))
    )


def find_price_outliers(orders: DataFrame, factor: int) -> DataFrame:
    """Find orders priced more than `factor` times above or below their product's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        orders.join(materialize(median_prices(orders)), "product_id")
        .filter((price > median * factor) | (price * factor < median))
        .select("order_id", "product_id", price, median)
    )
