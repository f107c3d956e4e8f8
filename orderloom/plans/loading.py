"""Loading the waiting files, rows and updates onto the stored tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.calendar import received_date
from orderloom.jobs import export, merge, withdrawal
from orderloom.jobs.derived import STORE_SUMMARY
from orderloom.jobs.ingest import ingest, load_files
from orderloom.jobs.recovery import simulate_crash_recovery
from orderloom.operators import files, kpis, upsert
from orderloom.plans.sandbox import empty_location, create_sandbox
from orderloom.sources import tables
from orderloom.sources.warehouse import ORDERS, REJECTS, read_orders, read_rejects


def batch_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source file's content-based batch id and flag duplicate deliveries."""
    return files.fingerprint_files(tables.order_files(spark, data_dir))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file has a valid encoding and all required columns."""
    check_results = files.check_files(tables.order_files(spark, data_dir))
    return check_results.select("file_id", "status", "message")


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the standard layout to detect schema drift early."""
    return files.compare_header_layouts(tables.order_files(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse loadable files into string cells, including records with too few or too many cells."""
    return files.read_records(tables.order_files(spark, data_dir))


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return per-file counts and the table totals after each file."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    run = ingest(spark, tables.order_files(spark, data_dir), location)
    return run.summary().drop("file_name", "message")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return the run's counts and the table totals in one row."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    return load_files(tables.order_files(spark, data_dir), location).totals()


def ingest_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return the resulting order table."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    return read_orders(load_files(tables.order_files(spark, data_dir), location).tables)


def ingest_reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and return the resulting reject table."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    return read_rejects(
        load_files(tables.order_files(spark, data_dir), location).tables
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state visible to readers when a load is interrupted, restarted and rerun."""
    location = create_sandbox(spark, data_dir, ORDERS, REJECTS)
    return simulate_crash_recovery(tables.order_files(spark, data_dir), location)


def rebuild_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the tables from the source files and return their headline metrics."""
    snapshot = ingest(
        spark, tables.order_files(spark, data_dir), empty_location(spark)
    ).tables
    return kpis.headline_metrics(read_orders(snapshot), read_rejects(snapshot))


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files, export the report and read back its reorder queue."""
    _, export_result = export.ingest_and_report(
        spark,
        tables.order_files(spark, data_dir),
        create_sandbox(spark, data_dir, ORDERS, REJECTS),
        empty_location(spark),
        [export.JSON],
    )
    return export_result.read("reorder_queue").withColumnRenamed("row_no", "priority")


def split_accept_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into typed orders and quarantined rows, and return the orders."""
    raw_rows = tables.order_rows(spark, data_dir)
    loads = tables.order_loads(spark, data_dir)
    return merge.split_rows(raw_rows, loads, empty_location(spark)).read(merge.ACCEPTED)


def reject_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rejects of each batch in the load log and return the reject table."""
    raw_rows = tables.order_rows(spark, data_dir)
    loads = tables.order_loads(spark, data_dir)
    location = create_sandbox(spark, data_dir, REJECTS)
    return read_rejects(merge.replace_rejects(raw_rows, loads, location, compact=True))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates and return the compacted orders. The latest load takes precedence."""
    updates = tables.order_updates(spark, data_dir)
    location = create_sandbox(spark, data_dir, ORDERS)
    return read_orders(merge.upsert_orders(updates, location, compact=True))


def withdraw_batches(
    spark: SparkSession,
    data_dir: str,
    batch_ids: Sequence[str] = (),
    received_from: datetime.date | None = None,
    received_until: datetime.date = datetime.date.max,
) -> DataFrame:
    """Upsert the updates, then roll back the given batches and any with a row in the date range."""
    base_orders = tables.fact_orders(spark, data_dir)
    updates = tables.order_updates(spark, data_dir)
    location = create_sandbox(spark, data_dir, ORDERS)
    merge.upsert_orders(updates, location, compact=True)
    in_date_range = received_date().between(received_from, received_until)
    updates_to_roll_back = updates.filter(
        F.col("batch_id").isin(list(batch_ids)) | in_date_range
    )
    return withdrawal.roll_back_batches(
        updates_to_roll_back, base_orders, updates, location
    )


def retained_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that have no pending update."""
    return upsert.retained_orders(
        tables.fact_orders(spark, data_dir), tables.order_updates(spark, data_dir)
    )


def store_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store summary table, then refresh it incrementally from the pending updates."""
    location = create_sandbox(spark, data_dir, ORDERS)
    merge.build_derived_tables(spark, location, [STORE_SUMMARY])
    updates = tables.order_updates(spark, data_dir)
    return STORE_SUMMARY.read(merge.upsert_orders(updates, location, [STORE_SUMMARY]))
