"""Read input tables from a data directory, each stored as a file or folder named <table>.parquet.

A warehouse location with committed loads also works as a data directory for orders and rejects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import TABLES
from orderloom.sources.filesystem import SharedPath
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.warehouse import ORDERS, REJECTS, has_tables

# A backlog is processed in micro-batches of about this size, so a restart replays at most one.
MICRO_BATCH_BYTES = 64 * 2**30

# With the default `maxFileAge`, a stream silently skips files a week older than the latest one.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path within the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its predefined schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read the table as a stream: existing Parquet files first, then new ones as they arrive."""
    path = table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file source accepts only folders and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.options(
        maxBytesPerTrigger=micro_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(TABLES[name]).parquet(path)


def read_stored_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored orders and rejects from the same snapshot."""
    snapshot = Snapshot(spark, data_dir)
    return _read_stored_table(snapshot, ORDERS), _read_stored_table(snapshot, REJECTS)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders, one row per `order_id`."""
    return _read_stored_table(Snapshot(spark, data_dir), ORDERS)


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows rejected by previous loads."""
    return _read_stored_table(Snapshot(spark, data_dir), REJECTS)


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files as bytes. Ascending `file_id` defines the load order."""
    return read_table(spark, data_dir, "order_files")


def order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load log for `order_rows`, one row per load."""
    return read_table(spark, data_dir, "order_loads")


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records as string columns, in the schema that validation expects."""
    return flag_extra_cells(read_table(spark, data_dir, "order_rows"))


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read validated, typed rows staged for upsert. Ascending `load_id` defines the load order."""
    return read_table(spark, data_dir, "order_updates")


def flag_extra_cells(df: DataFrame) -> DataFrame:
    """Replace `extra_cells` with the `has_extra_cells` flag, which is all that validation needs."""
    has_extra_cells = F.coalesce(F.array_size("extra_cells") > 0, F.lit(False))
    return df.withColumn("has_extra_cells", has_extra_cells).drop("extra_cells")


def _read_stored_table(snapshot: Snapshot, table: KeyedTable) -> DataFrame:
    if has_tables(snapshot):
        return table.read(snapshot)
    return read_table(snapshot.spark, snapshot.location, table.name)
