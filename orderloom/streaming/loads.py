"""Keeping the stored tables current as files or checked orders arrive.

No row is ever dropped for being late, so there are no watermarks. What has to be remembered about
an order, the stream's greatest load for it, is kept beside the order table and not in Spark's
state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.jobs.derived import DerivedTable
from orderloom.jobs.ingest import load_new_files, write_scanned
from orderloom.jobs.merge import build_derived_tables, write_orders
from orderloom.operators.files import scan_files
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.snapshots import Draft
from orderloom.streaming.runner import start_stream, trigger_options


def start_order_stream(
    updates_df: DataFrame,
    location: str,
    derived_tables: Sequence[DerivedTable] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of validated orders and keep `derived_tables` in sync.

    The highest `load_id` takes precedence, even if rows arrive out of order or more than once.
    """

    def write_batch(draft: Draft, batch_df: DataFrame, stream_id: str) -> None:
        write_orders(draft, batch_df, derived_tables, stream_id)

    build_derived_tables(updates_df.sparkSession, location, derived_tables)
    return start_stream(updates_df, location, "orders", write_batch, interval)


def start_file_stream(
    files_df: DataFrame,
    location: str,
    derived_tables: Sequence[DerivedTable] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of files. The highest `file_id` takes precedence, regardless of arrival order.

    A rejected file does not stop the stream; it is reported in the load log.
    """

    def write_batch(draft: Draft, batch_df: DataFrame, stream_id: str) -> None:
        write_scanned(draft, scan_files(batch_df), derived_tables, stream_id)

    build_derived_tables(files_df.sparkSession, location, derived_tables)
    return start_stream(files_df, location, "files", write_batch, interval)


def start_folder_stream(
    spark: SparkSession,
    folder: str,
    location: str,
    derived_tables: Sequence[DerivedTable] = (),
    interval: str | None = None,
    name_pattern: str = "*",
) -> StreamingQuery:
    """Poll a folder and load new CSV files. Files must be fully written before being moved in.

    Spark's file source skips empty files and some names, so a rate source acts as a timer instead.
    Each trigger runs `load_new_files`, whose load log also makes restarts safe.
    """

    def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
        load_new_files(spark, folder, location, derived_tables, name_pattern)

    build_derived_tables(spark, location, derived_tables)
    return (
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        .writeStream.foreachBatch(poll_folder)
        .option("checkpointLocation", create_scratch_folder(spark, "ticks"))
        .trigger(**trigger_options(interval))
        .start()
    )
