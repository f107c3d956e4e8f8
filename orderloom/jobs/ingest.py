"""Loading delivered CSV files into the stored tables.

A run takes any number of files and gives the same result as loading them one by one in the order
of their ids, but in a fixed number of Spark jobs. It changes the order table, the reject table and
the load log together or not at all, so it is always safe to run again.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.measures import sum_or_zero
from orderloom.jobs.derived import DerivedTable
from orderloom.jobs.merge import write_orders, write_rejects
from orderloom.jobs.views import committing, publish_views
from orderloom.operators.files import (
    BAD_ENCODING,
    OK,
    FILE_STATUS_COLUMNS,
    is_record,
    scan_files,
)
from orderloom.operators.joins import may_be_duplicate
from orderloom.operators.kpis import operations_kpis
from orderloom.operators.order_history import totals_after_loads
from orderloom.operators.ordering import numbered
from orderloom.operators.validation import (
    accepted_orders,
    check_rows_singly,
    is_accepted,
    reject_duplicates,
    rejected_rows,
    find_duplicate_ids,
)
from orderloom.sources.csv_folder import (
    check_csv_files,
    list_csv_files,
    read_csv_files,
    scan_csv_files,
)
from orderloom.sources.scratch import materialize, scratch_scope, get_materialized_size
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.warehouse import (
    LOAD_LOG,
    ORDERS,
    REJECTS,
    read_load_log,
    read_orders,
)

# Up to this size, shuffling all parsed records is cheaper than prefiltering duplicate candidates.
SMALL_RUN_BYTES = 4 * 2**20

_LOGGER = logging.getLogger(__name__)


class RejectedFile(ValueError):
    """Raised when a file cannot be loaded, e.g. because of an invalid encoding or header."""


@dataclass(frozen=True)
class IngestRun:
    """The result of a run. `log` holds each file's status and row counts (null if rejected)."""

    tables: Snapshot
    log: DataFrame
    accepted: DataFrame
    accepted_ids: DataFrame
    orders_before: DataFrame

    def totals(self) -> DataFrame:
        """Return one row with this run's counts and the resulting table-wide revenue and margin."""
        counts = self.log.agg(
            F.struct(
                sum_or_zero("accepted").alias("accepted"),
                sum_or_zero("rejected").alias("rejected"),
                F.count_if(F.col("status") != OK).alias("refused_files"),
            )
        )
        kpis = operations_kpis(read_orders(self.tables)).withColumn(
            "counts", counts.scalar()
        )
        return kpis.select("counts.*", "gross_revenue", "gross_margin")

    def refusals(self) -> DataFrame:
        """Return the rejected files and their rejection reasons."""
        return self.log.filter(F.col("status") != OK).select(*FILE_STATUS_COLUMNS)

    def summary(self) -> DataFrame:
        """Return the log with the order table's total revenue and margin after each loaded file.

        Unlike the run itself, this requires one full scan of the stored orders.
        """
        loads = _get_successful_loads(self.log)
        running_totals = totals_after_loads(
            self.orders_before, self.accepted, self.accepted_ids, loads
        )
        totals = running_totals.select(
            F.col("load_id").alias("file_id"),
            F.col("revenue").alias("gross_revenue"),
            F.col("margin").alias("gross_margin"),
        )
        return self.log.drop("commit_no").join(totals, "file_id", "left")


def log_progress(table: str) -> None:
    """Log that a table is written but not yet committed. The default `on_written` callback."""
    _LOGGER.info("Wrote the changes to %s", table)


def write_scanned(
    draft: Draft,
    scanned: DataFrame,
    derived: Sequence[DerivedTable] = (),
    stream_id: str | None = None,
    on_written: Callable[[str], None] = log_progress,
) -> IngestRun:
    """Validate scanned records and write the rejects, orders and log entries to a draft.

    A rejected file only produces a log entry. All files are read and validated before the first
    table is written.
    """
    # Read and parse the input once; all later steps use this typed, columnar copy.
    materialized = materialize(check_rows_singly(scanned))
    parsed = materialized.withColumn("load_id", F.col("file_id"))
    # An id that is unique in the run cannot repeat within a file or be superseded by a later file.
    is_duplicate_candidate = (
        may_be_duplicate(parsed, ["order_id"])
        if get_materialized_size(materialized) > SMALL_RUN_BYTES
        else None
    )
    duplicate_candidates = (
        parsed
        if is_duplicate_candidate is None
        else parsed.filter(is_duplicate_candidate)
    )
    validated = reject_duplicates(parsed, find_duplicate_ids(duplicate_candidates))
    records = validated.filter(is_record())
    accepted = accepted_orders(records)
    orders_before = read_orders(draft)

    commit_no = F.lit(draft.commit_no).cast("bigint").alias("commit_no")
    log = draft.append(LOAD_LOG, _build_file_log(validated).select(commit_no, "*"))
    write_rejects(draft, rejected_rows(records), _get_successful_loads(log))
    on_written(REJECTS.name)
    accepted_ids = write_orders(
        draft, accepted, derived, stream_id, is_duplicate_candidate
    )
    on_written(ORDERS.name)
    return IngestRun(draft, log, accepted, accepted_ids, orders_before)


def load_files(
    files: DataFrame,
    location: str,
    derived: Sequence[DerivedTable] = (),
    on_written: Callable[[str], None] = log_progress,
) -> IngestRun:
    """Load a table of files in one commit, creating the stored tables if the location has none."""
    return _load_scanned(scan_files(files), location, derived, on_written)


def ingest(
    spark: SparkSession,
    source: DataFrame | str,
    location: str,
    derived: Sequence[DerivedTable] = (),
    names: str = "*",
) -> IngestRun:
    """Load a DataFrame of files, one file, or a folder filtered by `names`, then publish views."""
    if isinstance(source, DataFrame):
        scanned = scan_files(source)
    else:
        scanned = scan_csv_files(read_csv_files(spark, source, names))
    run = _load_scanned(scanned, location, derived)
    publish_views(run.tables)
    return run


def ingest_file(spark: SparkSession, path: str, location: str) -> Row:
    """Load exactly one file and return its summary. A rejected file raises before any write."""
    with scratch_scope():
        files = read_csv_files(spark, path)
        statuses = files.select("status", "message").take(2)
        if len(statuses) != 1:
            raise ValueError(f"Expected exactly one file at {path}")
        ((status, message),) = statuses
        if status == BAD_ENCODING:
            raise RejectedFile("The file is not valid UTF-8")
        if status != OK:
            raise RejectedFile(message or status)
        run = _load_scanned(scan_csv_files(files), location)
        publish_views(run.tables)
        return run.summary().first()


def load_new_files(
    spark: SparkSession,
    folder: str,
    location: str,
    derived: Sequence[DerivedTable] = (),
    names: str = "*",
) -> None:
    """Incrementally load the folder's files whose paths are not in the load log, oldest first.

    The log is committed with the orders, so each file is loaded or rejected exactly once.
    """
    with scratch_scope():
        load_log = read_load_log(Snapshot(spark, location))
        source_files = list_csv_files(spark, folder, names)
        new_files = materialize(source_files.join(load_log, "file_name", "left_anti"))
        if not new_files.isEmpty():
            files = check_csv_files(
                numbered(new_files, "file_id", ["modified", "file_name"])
            )
            _load_scanned(scan_csv_files(files), location, derived)


def _load_scanned(
    scanned: DataFrame,
    location: str,
    derived: Sequence[DerivedTable] = (),
    on_written: Callable[[str], None] = log_progress,
) -> IngestRun:
    with committing(Draft(scanned.sparkSession, location)) as draft:
        return write_scanned(draft, scanned, derived, on_written=on_written)


def _build_file_log(validated: DataFrame) -> DataFrame:
    is_loaded = F.col("status") == OK
    return validated.groupBy(*FILE_STATUS_COLUMNS).agg(
        F.when(is_loaded, F.count_if(is_record() & is_accepted())).alias("accepted"),
        F.when(is_loaded, F.count_if(is_record() & ~is_accepted())).alias("rejected"),
    )


def _get_successful_loads(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == OK).select(
        F.col("file_id").alias("load_id"), "batch_id"
    )
