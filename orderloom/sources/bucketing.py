"""Parquet directories bucketed by key, so that joins on the key do not need to shuffle them.

Spark tracks bucketing metadata only in its catalog. Each function therefore registers the directory
as a uniquely named external table and drops it immediately after use, leaving the files intact.
"""

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

# The default codec, Snappy, barely compresses ids that exceed Parquet's dictionary size limit.
COMPRESSION = "zstd"


def write_bucketed(
    df: DataFrame, path: str, key_columns: Sequence[str], num_buckets: int
) -> None:
    """Write to a new directory. Each task writes one file per non-empty bucket, sorted by key."""
    with _temporary_table(df.sparkSession) as table:
        writer = df.write.bucketBy(num_buckets, list(key_columns)).sortBy(
            list(key_columns)
        )
        writer.saveAsTable(table, format="parquet", path=path, compression=COMPRESSION)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    key_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_bucketed`. The key columns and bucket count must match."""
    escaped_path = path.replace("'", "\\'")
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table)


@contextlib.contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"orderloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
