"""The operations report: headline metrics, store performance and the reorder queue."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions.display import escape_html, format_days, format_money, html_row
from orderloom.functions.measures import is_low_stock
from orderloom.operators import inventory, kpis
from orderloom.sources.scratch import materialize

# The markup in the last cell of every queue row.
_REORDER_BADGE = "<span class='risk'>Reorder</span>"


class Report(NamedTuple):
    """The three report sections, in display order."""

    metrics: DataFrame
    stores: DataFrame
    reorder_queue: DataFrame


def pair_totals(orders: DataFrame) -> DataFrame:
    """Return inventory position and totals per store-product pair, the input to all sections."""
    return inventory.inventory_position(orders, *kpis.order_totals())


def section_totals(orders: DataFrame) -> DataFrame:
    """Return store totals and queued store-product pairs, as an alternative to `pair_totals`.

    Scans the orders twice, but avoids shuffling per-pair totals and readings that aren't low stock.
    """
    stock_columns = ("category", *inventory.STOCK_COLUMNS)
    masked = orders.withColumns(
        {name: F.when(is_low_stock(), F.col(name)) for name in stock_columns}
    )
    queued = inventory.filter_queued_pairs(inventory.inventory_position(masked))
    return kpis.store_totals(orders).unionByName(queued, allowMissingColumns=True)


def company_kpis(pairs: DataFrame) -> DataFrame:
    """Compute the `operations_kpis` row from `pair_totals`."""
    return kpis.roll_up_totals(pairs).select(*kpis.kpi_columns())


def ranked_stores(pairs: DataFrame) -> DataFrame:
    """Compute the `store_performance` rows from `pair_totals`."""
    return kpis.rank_stores(
        kpis.store_metrics(kpis.roll_up_totals(pairs, ["store_id"]))
    )


def ranked_queue(pairs: DataFrame) -> DataFrame:
    """Compute the `reorder_queue` rows from `pair_totals`."""
    return inventory.prioritise(inventory.filter_queued_pairs(pairs))


def build_report(orders: DataFrame, rejects: DataFrame) -> Report:
    """Build all sections from three column-pruned scans of the orders, without a full sort."""
    queued = inventory.find_queued_pairs(orders)
    pairs = materialize(
        kpis.store_totals(orders).unionByName(queued, allowMissingColumns=True)
    )
    metrics = kpis.with_reject_count(company_kpis(pairs), rejects)
    return Report(metrics, ranked_stores(pairs), ranked_queue(pairs))


def to_json_records(report: Report) -> dict[str, DataFrame]:
    """Return each section with a `row_no`, and money as strings so JSON readers can't round it."""
    sections = Report(
        metrics=report.metrics.select(F.lit(1).cast("bigint").alias("row_no"), "*"),
        stores=report.stores.withColumnRenamed("revenue_rank", "row_no"),
        reorder_queue=report.reorder_queue.withColumnRenamed("priority", "row_no"),
    )
    return {name: _money_as_text(df) for name, df in sections._asdict().items()}


def html_items(report: Report) -> DataFrame:
    """Return `section`, `row_no` and `html` for each plain metric value and HTML table row."""
    fulfillment_days = F.col("average_fulfillment_days")
    metric_values = F.array(
        _as_string("orders"),
        *(format_money(F.col(name)) for name in ("gross_revenue", "gross_margin")),
        _as_string("low_stock_lines"),
        format_days(fulfillment_days, "d"),
        _as_string("rejected_records"),
    )
    store_row = html_row(
        escape_html(F.col("store_id")),
        *map(_as_string, ("orders", "units")),
        *(format_money(F.col(name)) for name in ("revenue", "margin")),
        format_days(fulfillment_days),
    )
    queue_row = html_row(
        *(escape_html(F.col(name)) for name in ("store_id", "product_id", "category")),
        *map(_as_string, ("inventory_on_hand", "reorder_level", "recent_units")),
        F.lit(_REORDER_BADGE),
    )
    metrics = report.metrics.select(F.posexplode(metric_values))
    return (
        _to_page_items("metrics", metrics, F.col("pos") + 1, F.col("col"))
        .union(
            _to_page_items("stores", report.stores, F.col("revenue_rank"), store_row)
        )
        .union(
            _to_page_items(
                "reorder_queue", report.reorder_queue, F.col("priority"), queue_row
            )
        )
    )


def _to_page_items(
    section: str, df: DataFrame, row_no: Column, html: Column
) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        row_no.cast("bigint").alias("row_no"),
        html.alias("html"),
    )


def _as_string(name: str) -> Column:
    return F.col(name).cast("string")


def _money_as_text(df: DataFrame) -> DataFrame:
    money_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _as_string(name) for name in money_columns})
