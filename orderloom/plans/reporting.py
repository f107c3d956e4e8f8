"""KPIs, decision views and exports for the operations report."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import export, star, views
from orderloom.jobs.ingest import load_files
from orderloom.jobs.merge import upsert_orders
from orderloom.operators import inventory, kpis
from orderloom.plans.sandbox import empty_location, create_sandbox
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import (
    fact_orders,
    order_files,
    order_updates,
    quality_rejects,
    read_stored_tables,
    stream_table,
)
from orderloom.sources.warehouse import ORDERS, REJECTS, open_warehouse
from orderloom.streaming.loads import start_order_stream

_STORE_OVERVIEW_SQL = """
    SELECT store_id,
           revenue,
           try_divide(double(revenue), (SELECT double(gross_revenue) FROM operations_kpis))
               AS revenue_share,
           coalesce(items, 0) AS reorder_items,
           coalesce(gap, 0) AS total_stock_gap
    FROM store_performance
    LEFT JOIN (
        SELECT store_id, count(*) AS items, sum(stock_gap) AS gap
        FROM reorder_queue
        GROUP BY store_id
    ) USING (store_id)
"""


def operations_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide orders, revenue, margin, low-stock lines and mean fulfillment time."""
    return kpis.operations_kpis(fact_orders(spark, data_dir))


def reject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rejects across all batches."""
    return kpis.reject_count(quality_rejects(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics shown at the top of the report."""
    return kpis.headline_metrics(*read_stored_tables(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue."""
    return kpis.store_performance(fact_orders(spark, data_dir))


def store_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and margin by store for charting."""
    return kpis.store_totals(fact_orders(spark, data_dir)).select(
        "store_id", "revenue", "margin"
    )


def reorder_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each store must reorder, ranked most urgent first."""
    return inventory.reorder_queue(fact_orders(spark, data_dir))


def reorder_by_category(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return the reorder queue, optionally filtered by category, keeping its global priorities."""
    return inventory.filter_by_categories(reorder_queue(spark, data_dir), categories)


def reorder_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder queue's category filter options and the scale of the stock gap bar."""
    return inventory.queue_categories(_read_queued_pairs(spark, data_dir))


def max_stock_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest stock gap in the reorder queue, with a minimum of 1."""
    return inventory.max_stock_gap(_read_queued_pairs(spark, data_dir))


def decision_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and query them for each store's revenue share and reorder totals."""
    views.register_views(*read_stored_tables(spark, data_dir))
    return spark.sql(_STORE_OVERVIEW_SQL)


def shared_views(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Query the global temp views from another session after publishing, loading and streaming."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    prefix = f"trial{uuid.uuid4().hex}_"
    dashboard_session = spark.newSession()

    def snapshot_overview(stage: str) -> DataFrame:
        return _snapshot_with_label(
            "stage",
            stage,
            _read_overview(dashboard_session, f"global_temp.{prefix}", categories),
        )

    views.publish_views(open_warehouse(spark, location), prefix)
    try:
        after_publish = snapshot_overview("published")
        load_files(order_files(spark, data_dir), location)
        after_load = snapshot_overview("loaded")
        updates = stream_table(spark, data_dir, "order_updates")
        start_order_stream(updates, location).awaitTermination()
        return after_publish.union(after_load).union(snapshot_overview("streamed"))
    finally:
        views.drop_views(spark, prefix)


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as JSON with exact monetary values and read back its records."""
    return export.read_json_export(_export(spark, data_dir, export.JSON))


def export_report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as HTML in ordered parts, and return its display values and table rows."""
    return _export(spark, data_dir, export.HTML_PARTS).read(export.HTML_ITEMS)


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, overwrite it after upserting the updates, and audit both versions."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    output_dir = empty_location(spark)

    def export_and_audit(version: int) -> DataFrame:
        export.export_report(spark, location, output_dir)
        return _snapshot_with_label(
            "edition", version, export.audit_export(spark, output_dir)
        )

    initial_audit = export_and_audit(1)
    upsert_orders(order_updates(spark, data_dir), location)
    return initial_audit.union(export_and_audit(2))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema and return totals per dimension member before and after the updates."""
    location = empty_location(spark)
    models = {
        "built": star.load_star_schema(fact_orders(spark, data_dir), location),
        "refreshed": star.refresh_star_schema(order_updates(spark, data_dir), location),
    }
    initial_totals, refreshed_totals = (
        star.compute_member_totals(model).select(F.lit(stage).alias("stage"), "*")
        for stage, model in models.items()
    )
    return initial_totals.union(refreshed_totals)


def _snapshot_with_label(column: str, label: str | int, df: DataFrame) -> DataFrame:
    """Add a label column and materialize the DataFrame to capture its current rows."""
    return materialize(df.select(F.lit(label).alias(column), "*"))


def _read_overview(
    spark: SparkSession, prefix: str, categories: Sequence[str] | None
) -> DataFrame:
    queue = spark.table(f"{prefix}reorder_queue")
    dfs_to_count = {
        "stores": spark.table(f"{prefix}store_performance"),
        "reorder_items": queue,
        "rejected_records": spark.table(f"{prefix}quality_rejects"),
        "chosen_items": inventory.filter_by_categories(queue, categories),
    }
    count_columns = (
        df.agg(F.count("*")).scalar().alias(name) for name, df in dfs_to_count.items()
    )
    kpi_columns = ("order_count", "gross_revenue", "gross_margin")
    return spark.table(f"{prefix}operations_kpis").select(*kpi_columns, *count_columns)


def _read_queued_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.filter_queued_pairs(
        inventory.inventory_position(fact_orders(spark, data_dir))
    )


def _export(spark: SparkSession, data_dir: str, file_format: str) -> export.Export:
    tables = read_stored_tables(spark, data_dir)
    return export.export_tables(*tables, empty_location(spark), [file_format])
