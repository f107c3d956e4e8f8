"""Streaming jobs that run until a data directory's backlog is processed."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import derived
from orderloom.operators.rejects import batch_lineage
from orderloom.plans.sandbox import empty_location, create_sandbox
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.tables import flag_extra_cells, order_loads, stream_table
from orderloom.sources.warehouse import ORDERS, REJECTS, read_orders, read_rejects
from orderloom.streaming import loads, monitors

INACTIVITY_TIMEOUT = datetime.timedelta(hours=168)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files as a stream and return the resulting batch lineage."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    files = stream_table(spark, data_dir, "order_files")
    loads.start_file_stream(files, location).awaitTermination()
    snapshot = Snapshot(spark, location)
    lineage = batch_lineage(read_orders(snapshot), read_rejects(snapshot))
    return lineage.select("batch_id", "stored_orders", "revenue", "reject_rows")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the order table and return the table."""
    return read_orders(_stream_updates(spark, data_dir))


def stream_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the store summary table from the update stream and return it."""
    return derived.STORE_SUMMARY.read(
        _stream_updates(spark, data_dir, derived.STORE_SUMMARY)
    )


def stream_reorder_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the reorder queue table from the update stream and return it."""
    return derived.REORDER_QUEUE.read(
        _stream_updates(spark, data_dir, derived.REORDER_QUEUE)
    )


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rejects per reason code from the stream of raw rows."""
    location = empty_location(spark)
    raw_rows = flag_extra_cells(stream_table(spark, data_dir, "order_rows"))
    monitors.start_reject_monitor(
        raw_rows, order_loads(spark, data_dir), location
    ).awaitTermination()
    return monitors.DAILY_REJECTS.read(Snapshot(spark, location))


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily intake per store from the update stream."""
    location = empty_location(spark)
    updates = stream_table(spark, data_dir, "order_updates")
    monitors.start_intake_monitor(updates, location).awaitTermination()
    return monitors.DAILY_INTAKE.read(Snapshot(spark, location))


def stream_delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    inactivity_timeout: datetime.timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Stream the load log and detect per-sender delivery gaps that exceed the timeout."""
    location = empty_location(spark)
    load_log = stream_table(spark, data_dir, "order_loads")
    monitors.start_gap_monitor(
        load_log, location, inactivity_timeout
    ).awaitTermination()
    return monitors.DELIVERY_GAPS.read(Snapshot(spark, location))


def _stream_updates(
    spark: SparkSession, data_dir: str, *derived_tables: derived.DerivedTable
) -> Snapshot:
    location = create_sandbox(spark, data_dir, ORDERS)
    updates = stream_table(spark, data_dir, "order_updates")
    loads.start_order_stream(updates, location, derived_tables).awaitTermination()
    return Snapshot(spark, location)
