"""Merge versioned rows by key while repartitioning them into new buckets.

Spark shuffles row by row, which takes five times the orders' size on disk. Here each task shuffles
one compressed Parquet block per bucket instead. The `mapInArrow` functions are nested so that
executors need Arrow installed but not this package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of rows a task serializes at once. Above the bucket limit, blocks are too small to compress.
PACKED_BYTES = 2**26
MOST_PACKED_BUCKETS = 2**11

_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "write_statistics": False,
    "store_decimal_as_integer": True,
}


def get_latest_records_bucketed(
    df: DataFrame, key: Sequence[str], version_col: str, buckets: int
) -> DataFrame:
    """Return all rows with the highest version for their key, in one sorted partition per bucket.

    Bucket assignment matches `bucketBy`, and each task holds one bucket in memory. Versions must
    not be null. As in a join, a key containing a null never matches another key.
    """
    sort_keys = [*((name, "ascending") for name in key), (version_col, "descending")]

    def keep_latest_versions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            pa.BufferReader(blob.as_buffer())
            for batch in batches
            for blob in batch["block"]
        )
        tables = [pq.ParquetFile(block).read(use_threads=False) for block in blocks]
        if not tables:
            return
        bucket = pa.concat_tables(tables).combine_chunks()
        tables.clear()
        bucket = bucket.sort_by(sort_keys)
        matches_previous = [
            pc.equal(bucket[name][1:], bucket[name][:-1]).fill_null(False)
            for name in key
        ]
        is_first = np.append(
            True, ~np.all([mask.to_numpy() for mask in matches_previous], axis=0)
        )
        versions = bucket[version_col].to_numpy()
        max_versions = versions[is_first][is_first.cumsum() - 1]
        yield from bucket.filter(versions == max_versions).to_batches(
            max_chunksize=10_000
        )

    partitioned_blocks = _serialize_blocks(df, key, buckets).repartitionById(
        buckets, "bucket"
    )
    return partitioned_blocks.mapInArrow(keep_latest_versions, df.schema)


def _serialize_blocks(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    def serialize_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks().sort_by("_bucket")
        runs = np.unique(
            table["_bucket"].to_numpy(), return_index=True, return_counts=True
        )
        for bucket, start, length in zip(*runs):
            block = pa.BufferOutputStream()
            pq.write_table(
                table.slice(start, length).drop_columns("_bucket"),
                block,
                **_BLOCK_WRITE_OPTIONS,
            )
            yield pa.record_batch(
                {"bucket": [bucket], "block": [block.getvalue().to_pybytes()]}
            )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= PACKED_BYTES:
                yield from serialize_buffer(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_buffer(buffer)

    bucketed = df.withColumn("_bucket", F.pmod(F.hash(*key), F.lit(buckets)))
    return bucketed.mapInArrow(serialize_partition, "bucket int, block binary")
