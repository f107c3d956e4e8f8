"""Temporary table locations that let a job run without modifying its input."""

from pyspark.sql import SparkSession

from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.snapshots import Draft, Snapshot
from orderloom.sources.tables import table_path
from orderloom.sources.warehouse import has_tables


def empty_location(spark: SparkSession) -> str:
    """Create an empty temporary table location."""
    return create_scratch_folder(spark, "tables")


def create_sandbox(spark: SparkSession, data_dir: str, *tables: KeyedTable) -> str:
    """Create a temporary location seeded with the given tables from `data_dir`.

    Plain Parquet tables are read in place. Tables from an existing table location are copied.
    """
    source_snapshot = Snapshot(spark, data_dir)
    with Draft(spark, empty_location(spark)) as draft:
        for table in tables:
            if has_tables(source_snapshot):
                table.overwrite(draft, table.read(source_snapshot))
            else:
                table.adopt(draft, table_path(data_dir, table.name))
    return draft.location
