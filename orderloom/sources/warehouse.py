"""The stored order and reject tables. They share one location, so commits update both atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from orderloom.schemas import FACT_ORDERS, QUALITY_REJECTS, schema_of
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.snapshots import Draft, Snapshot

ORDERS = KeyedTable("fact_orders", FACT_ORDERS, ("order_id",), bucketed=True)
REJECTS = KeyedTable("quality_rejects", QUALITY_REJECTS, ("batch_id",), unique=False)

LOAD_LOG = "load_log"
_LOAD_LOG_SCHEMA = schema_of(
    commit_no=LongType(),
    file_id=LongType(),
    **dict.fromkeys(("file_name", "batch_id", "status", "message"), StringType()),
    accepted=LongType(),
    rejected=LongType(),
)


def has_tables(snapshot: Snapshot) -> bool:
    """Return whether the snapshot contains the orders or rejects table."""
    return ORDERS.name in snapshot or REJECTS.name in snapshot


def open_warehouse(spark: SparkSession, location: str) -> Snapshot:
    """Return a consistent snapshot of the tables. Raise `FileNotFoundError` if there are none."""
    snapshot = Snapshot(spark, location)
    if not has_tables(snapshot):
        raise FileNotFoundError(f"No tables have been committed at {snapshot.location}")
    return snapshot


def read_orders(snapshot: Snapshot) -> DataFrame:
    """Read the current orders, one row per `order_id`."""
    return ORDERS.read(snapshot)


def read_rejects(snapshot: Snapshot) -> DataFrame:
    """Read the current rejects, one row per rejected record."""
    return REJECTS.read(snapshot)


def read_load_log(snapshot: Snapshot) -> DataFrame:
    """Read the status, row counts and commit number of every loaded or rejected file."""
    return snapshot.read(LOAD_LOG, _LOAD_LOG_SCHEMA)


def register_existing_tables(
    spark: SparkSession,
    location: str,
    orders_path: str | None = None,
    rejects_path: str | None = None,
) -> None:
    """Initialize a new location from existing Parquet tables, which are never modified.

    They are read in place until a large load, a second load or a compaction rewrites the orders.
    """
    with Draft(spark, location) as draft:
        if draft.datasets:
            raise FileExistsError(f"{draft.location} already holds tables")
        for table, path in ((ORDERS, orders_path), (REJECTS, rejects_path)):
            if path is not None:
                table.adopt(draft, path)
